-- count, mean, deviation, min, quartiles and max of pieces and weight per file kind.
WITH r AS (SELECT kind, 'pieces' AS measure, CAST(CASE WHEN regexp_full_match(pieces, '\s*[+-]?\d+(\.0+)?\s*') THEN TRY_CAST(regexp_replace(trim(pieces), '\.0+$', '') AS INTEGER) END AS DOUBLE) AS v FROM (SELECT *, CASE WHEN regexp_matches(file_path, '/prod-[^/]*?-diff\.csv000[^/]*$') THEN CASE WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%shipment-info%' THEN 'shipment-info' WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%customer-invoices%' THEN 'customer-invoices' WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%shipment-milestone%' THEN 'shipment-milestone' END END AS kind FROM feed_rows)
           UNION ALL SELECT kind, 'weight', TRY_CAST(CASE WHEN regexp_full_match(replace(weight_lb, ',', ''), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN trim(replace(weight_lb, ',', '')) END AS DOUBLE) FROM (SELECT *, CASE WHEN regexp_matches(file_path, '/prod-[^/]*?-diff\.csv000[^/]*$') THEN CASE WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%shipment-info%' THEN 'shipment-info' WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%customer-invoices%' THEN 'customer-invoices' WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%shipment-milestone%' THEN 'shipment-milestone' END END AS kind FROM feed_rows))
SELECT kind, measure, count(v) AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM r WHERE kind IN ('shipment-info', 'shipment-milestone') AND v IS NOT NULL GROUP BY kind, measure
