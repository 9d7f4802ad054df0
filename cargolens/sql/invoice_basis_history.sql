-- Which version of its shipment applied while each invoiced amount stood.
WITH v(file_nbr, version, valid_from, valid_to) AS (SELECT file_nbr, version, valid_from, valid_to FROM (
WITH s AS (SELECT file_nbr, event_time, row(bill_to_nbr, source_system, shipper_name, consignee_name, origin_city, dest_city, pieces, weight_lb, service_level, eta_date, remarks) AS state, bill_to_nbr, source_system, shipper_name, consignee_name, origin_city, dest_city, pieces, weight_lb, service_level, eta_date, remarks
  FROM (SELECT *, CASE WHEN regexp_full_match(event_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{3})?') AND NOT starts_with(event_date, '1900-01-01 00:00:00') THEN try_strptime(event_date, ['%Y-%m-%d %H:%M:%S.%g', '%Y-%m-%d %H:%M:%S']) END AS event_time
        FROM feed_rows WHERE regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%shipment-info%' AND record_type = 'NEW' AND file_nbr IS NOT NULL)
  WHERE event_time IS NOT NULL QUALIFY row_number() OVER (PARTITION BY file_nbr, event_time ORDER BY file_path DESC, line_no DESC) = 1),
o AS (SELECT * FROM s WINDOW w AS (PARTITION BY file_nbr ORDER BY event_time)
      QUALIFY row_number() OVER w = 1 OR state IS DISTINCT FROM lag(state) OVER w)
SELECT file_nbr, row_number() OVER w AS version, event_time AS valid_from, lead(event_time) OVER w AS valid_to, bill_to_nbr, source_system, shipper_name, consignee_name, origin_city, dest_city, pieces, weight_lb, service_level, eta_date, remarks
FROM o WINDOW w AS (PARTITION BY file_nbr ORDER BY event_time))),
i AS (SELECT file_nbr, invoice_nbr, event_time, total, upper(trim(coalesce(currency, ''), ' ')) AS cur
  FROM (SELECT file_path, line_no, file_nbr, invoice_nbr, currency, CASE WHEN regexp_full_match(event_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{3})?') AND NOT starts_with(event_date, '1900-01-01 00:00:00') THEN try_strptime(event_date, ['%Y-%m-%d %H:%M:%S.%g', '%Y-%m-%d %H:%M:%S']) END AS event_time,
               TRY_CAST(round_even(TRY_CAST(CASE WHEN regexp_full_match(replace(invoice_total, ',', ''), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN trim(replace(invoice_total, ',', '')) END AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS total
        FROM feed_rows WHERE regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%customer-invoices%' AND record_type = 'NEW' AND file_nbr IS NOT NULL AND invoice_nbr IS NOT NULL)
  WHERE event_time IS NOT NULL QUALIFY row_number() OVER (PARTITION BY file_nbr, invoice_nbr, event_time ORDER BY file_path DESC, line_no DESC) = 1),
c AS (SELECT * FROM i WINDOW w AS (PARTITION BY file_nbr, invoice_nbr ORDER BY event_time)
      QUALIFY row_number() OVER w = 1 OR total IS DISTINCT FROM lag(total) OVER w OR cur IS DISTINCT FROM lag(cur) OVER w),
a AS (SELECT *, lead(event_time) OVER (PARTITION BY file_nbr, invoice_nbr ORDER BY event_time) AS until FROM c)
SELECT a.file_nbr, invoice_nbr, greatest(event_time, valid_from), least(until, valid_to), total, cur, version, valid_from > event_time
FROM a JOIN v ON v.file_nbr = a.file_nbr AND event_time < coalesce(valid_to, 'infinity') AND valid_from < coalesce(until, 'infinity')
