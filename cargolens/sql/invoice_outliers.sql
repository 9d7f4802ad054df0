-- Invoices far from the median of the customer's three before and three after.
WITH inv AS (
  SELECT *, upper(trim(coalesce(currency, ''), ' ')) AS cur
  FROM (SELECT file_path, line_no, bill_to_nbr, invoice_nbr, currency, CASE WHEN regexp_full_match(event_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{3})?') AND NOT starts_with(event_date, '1900-01-01 00:00:00') THEN try_strptime(event_date, ['%Y-%m-%d %H:%M:%S.%g', '%Y-%m-%d %H:%M:%S']) END AS event_time,
               TRY_CAST(round_even(TRY_CAST(CASE WHEN regexp_full_match(replace(invoice_total, ',', ''), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN trim(replace(invoice_total, ',', '')) END AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS total
        FROM feed_rows WHERE regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%customer-invoices%' AND record_type = 'NEW' AND bill_to_nbr <> '' AND invoice_nbr IS NOT NULL)
  WHERE event_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY bill_to_nbr, invoice_nbr ORDER BY event_time DESC, file_path DESC, line_no DESC) = 1),
m AS (SELECT *, count(*) OVER w AS n, median(CAST(total AS DOUBLE)) OVER w AS med FROM inv WHERE total IS NOT NULL
      WINDOW w AS (PARTITION BY bill_to_nbr, cur ORDER BY event_time, file_path, line_no ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)),
r AS (SELECT *, CASE WHEN n >= 4 THEN med END AS typical, CASE WHEN n >= 4 AND med <> 0 THEN CAST(total AS DOUBLE) / med END AS ratio FROM m)
SELECT file_path, line_no, bill_to_nbr, cur, invoice_nbr, total, typical, ratio, coalesce(ratio > 2 OR ratio < 0.5, false) FROM r
