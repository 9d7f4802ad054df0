-- Promised arrival date plus two business days and one month, and the lead time from the first change.
WITH h AS (SELECT order_no, try_strptime(eta_datetime, '%Y-%m-%d %H:%M:%S.%g') AS eta FROM order_headers
           WHERE eta_datetime <> '1900-01-01 00:00:00.000' AND regexp_full_match(eta_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')),
f AS (SELECT json_extract_string(new_image, '$.FK_OrderNo.S') AS o, min(arrival_ts) AS first FROM milestone_changes
      WHERE json_extract_string(new_image, '$.FK_OrderNo.S') IS NOT NULL GROUP BY ALL),
j AS (SELECT h.order_no, h.eta, CAST(h.eta AS DATE) AS d, epoch_us(h.eta - f.first) AS lead
      FROM h LEFT JOIN f ON CAST(h.order_no AS VARCHAR) = f.o)
SELECT order_no, d AS eta_date,
       CAST(d + CASE isodow(d) WHEN 4 THEN 4 WHEN 5 THEN 4 WHEN 6 THEN 3 ELSE 2 END AS DATE) AS plus2_bd,
       CAST(d + INTERVAL 1 MONTH AS DATE) AS plus1_month,
       CAST(trunc(lead / 86400000000.0) AS INTEGER) AS lead_days,
       CAST(trunc((lead - trunc(lead / 86400000000.0) * 86400000000) / 3600000000.0) AS INTEGER) AS lead_hours
FROM j
