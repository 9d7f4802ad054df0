-- Typed event time, pieces, weight and invoice total, with a count of cells that failed to parse.
WITH r AS (
  SELECT file_path, line_no, event_date, pieces, weight_lb, invoice_total,
         CASE WHEN regexp_full_match(event_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{3})?') AND NOT starts_with(event_date, '1900-01-01 00:00:00') THEN try_strptime(event_date, ['%Y-%m-%d %H:%M:%S.%g', '%Y-%m-%d %H:%M:%S']) END AS event_time, CASE WHEN regexp_full_match(pieces, '\s*[+-]?\d+(\.0+)?\s*') THEN TRY_CAST(regexp_replace(trim(pieces), '\.0+$', '') AS INTEGER) END AS pieces_n, TRY_CAST(CASE WHEN regexp_full_match(replace(weight_lb, ',', ''), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN trim(replace(weight_lb, ',', '')) END AS DOUBLE) AS weight,
         TRY_CAST(round_even(TRY_CAST(CASE WHEN regexp_full_match(replace(invoice_total, ',', ''), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN trim(replace(invoice_total, ',', '')) END AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS total
  FROM feed_rows)
SELECT file_path, line_no, event_time, pieces_n, weight, total,
       CAST((event_date IS NOT NULL AND event_date <> '' AND event_time IS NULL)::INT
          + (pieces IS NOT NULL AND pieces <> '' AND pieces_n IS NULL)::INT
          + (weight_lb IS NOT NULL AND weight_lb <> '' AND weight IS NULL)::INT
          + (invoice_total IS NOT NULL AND invoice_total <> '' AND total IS NULL)::INT AS INTEGER) AS bad_fields
FROM r
