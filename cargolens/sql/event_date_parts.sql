-- Calendar fields of each change's event time.
WITH d AS (SELECT event_id, json_extract_string(new_image, '$.FK_OrderNo.S') AS order_no, json_extract_string(new_image, '$.FK_OrderStatusId.S') AS status, json_extract_string(new_image, '$.EventDateTime.S') AS event_text FROM (SELECT * FROM milestone_changes QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq_nbr) = 1)),
r AS (SELECT event_id, CASE WHEN regexp_full_match(event_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') THEN try_strptime(event_text, '%Y-%m-%d %H:%M:%S.%g') END AS t FROM d)
SELECT event_id, t AS event_time, year(t) AS year, month(t) AS month, day(t) AS day, hour(t) AS hour, minute(t) AS minute,
       second(t) AS second, isodow(t) - 1 AS weekday, weekofyear(t) AS iso_week, quarter(t) AS quarter, dayofyear(t) AS day_of_year,
       CAST(t AS DATE) = last_day(t) AS is_month_end,
       CAST(t AS DATE) = last_day(make_date(year(t), quarter(t) * 3, 1)) AS is_quarter_end,
       (year(t) % 4 = 0 AND year(t) % 100 <> 0) OR year(t) % 400 = 0 AS is_leap_year
FROM r WHERE t IS NOT NULL
