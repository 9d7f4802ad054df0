-- Charge per pound of each invoice, by the shipment's weight at that time.
WITH n AS (SELECT *, CASE WHEN regexp_full_match(event_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{3})?') AND NOT starts_with(event_date, '1900-01-01 00:00:00') THEN try_strptime(event_date, ['%Y-%m-%d %H:%M:%S.%g', '%Y-%m-%d %H:%M:%S']) END AS t FROM feed_rows WHERE record_type = 'NEW'),
r AS (SELECT file_nbr, t, avg(w) AS w FROM (SELECT file_nbr, t, TRY_CAST(CASE WHEN regexp_full_match(replace(weight_lb, ',', ''), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN trim(replace(weight_lb, ',', '')) END AS DOUBLE) AS w FROM n WHERE regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%shipment-info%')
      WHERE file_nbr IS NOT NULL AND t IS NOT NULL AND w IS NOT NULL GROUP BY file_nbr, t),
i AS (SELECT file_path, line_no, file_nbr, t, TRY_CAST(round_even(TRY_CAST(CASE WHEN regexp_full_match(replace(invoice_total, ',', ''), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN trim(replace(invoice_total, ',', '')) END AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS total FROM n WHERE regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%customer-invoices%'),
b AS (SELECT i.*, p.t AS t0, p.w AS w0, q.t AS t1, q.w AS w1 FROM i ASOF LEFT JOIN r p ON i.file_nbr = p.file_nbr AND i.t >= p.t
      ASOF LEFT JOIN r q ON i.file_nbr = q.file_nbr AND i.t <= q.t),
e AS (SELECT *, CASE WHEN t0 = t OR t1 IS NULL THEN w0
                     WHEN t0 IS NOT NULL THEN w0 + (w1 - w0) * epoch_us(t - t0) / epoch_us(t1 - t0) END AS weight FROM b)
SELECT file_path, line_no, file_nbr, t, total, weight, weight IS NOT NULL AND t0 IS DISTINCT FROM t,
       CASE WHEN weight <> 0 THEN CAST(total AS DOUBLE) / weight END FROM e
