-- Per bill-to customer and file kind: rows, shipments, weights and event time range.
SELECT bill_to_nbr, kind, count(*) AS rows, count(DISTINCT file_nbr) AS shipments,
       coalesce(sum(w), 0.0) AS weight_sum, min(w) AS weight_min, max(w) AS weight_max,
       bool_and(w IS NOT NULL) AS all_weighted, min(t) AS first_event, max(t) AS last_event
FROM (SELECT *, CASE WHEN regexp_matches(file_path, '/prod-[^/]*?-diff\.csv000[^/]*$') THEN CASE WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%shipment-info%' THEN 'shipment-info' WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%customer-invoices%' THEN 'customer-invoices' WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%shipment-milestone%' THEN 'shipment-milestone' END END AS kind, TRY_CAST(CASE WHEN regexp_full_match(replace(weight_lb, ',', ''), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN trim(replace(weight_lb, ',', '')) END AS DOUBLE) AS w, CASE WHEN regexp_full_match(event_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{3})?') AND NOT starts_with(event_date, '1900-01-01 00:00:00') THEN try_strptime(event_date, ['%Y-%m-%d %H:%M:%S.%g', '%Y-%m-%d %H:%M:%S']) END AS t FROM feed_rows)
WHERE bill_to_nbr IS NOT NULL AND kind IS NOT NULL GROUP BY bill_to_nbr, kind
