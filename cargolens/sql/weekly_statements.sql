-- Invoices, amount and running total per customer, currency and week ending Sunday.
WITH inv AS (
  SELECT *, upper(trim(coalesce(currency, ''), ' ')) AS cur
  FROM (SELECT file_path, line_no, bill_to_nbr, invoice_nbr, currency, CASE WHEN regexp_full_match(event_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{3})?') AND NOT starts_with(event_date, '1900-01-01 00:00:00') THEN try_strptime(event_date, ['%Y-%m-%d %H:%M:%S.%g', '%Y-%m-%d %H:%M:%S']) END AS event_time,
               TRY_CAST(round_even(TRY_CAST(CASE WHEN regexp_full_match(replace(invoice_total, ',', ''), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN trim(replace(invoice_total, ',', '')) END AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS total
        FROM feed_rows WHERE regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%customer-invoices%' AND record_type = 'NEW' AND bill_to_nbr <> '' AND invoice_nbr IS NOT NULL)
  WHERE event_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY bill_to_nbr, invoice_nbr ORDER BY event_time DESC, file_path DESC, line_no DESC) = 1),
w AS (SELECT bill_to_nbr, cur, CAST(event_time AS DATE) + CAST((7 - isodow(event_time)) AS INTEGER) AS week_end, count(*) AS n,
             coalesce(sum(total), 0) AS amount FROM inv GROUP BY ALL),
g AS (SELECT bill_to_nbr, cur, CAST(unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY)) AS DATE) AS week_end
      FROM w GROUP BY bill_to_nbr, cur)
SELECT bill_to_nbr, cur, week_end, coalesce(n, 0), CAST(coalesce(amount, 0) AS DECIMAL(28,2)),
       CAST(sum(coalesce(amount, 0)) OVER (PARTITION BY bill_to_nbr, cur ORDER BY week_end) AS DECIMAL(28,2))
FROM g LEFT JOIN w USING (bill_to_nbr, cur, week_end)
