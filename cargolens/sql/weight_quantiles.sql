-- Exact quartiles (linear) and the half-to-even nearest-rank median of weights per service level.
WITH r AS (SELECT service_level, TRY_CAST(CASE WHEN regexp_full_match(replace(weight_lb, ',', ''), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN trim(replace(weight_lb, ',', '')) END AS DOUBLE) AS w FROM (SELECT *, CASE WHEN regexp_matches(file_path, '/prod-[^/]*?-diff\.csv000[^/]*$') THEN CASE WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%shipment-info%' THEN 'shipment-info' WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%customer-invoices%' THEN 'customer-invoices' WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%shipment-milestone%' THEN 'shipment-milestone' END END AS kind FROM feed_rows) WHERE kind = 'shipment-info'),
s AS (SELECT service_level, w, row_number() OVER (PARTITION BY service_level ORDER BY w) - 1 AS i, count(*) OVER (PARTITION BY service_level) AS n
      FROM r WHERE service_level IS NOT NULL AND w IS NOT NULL)
SELECT service_level, any_value(n) AS n,
       quantile_cont(w, 0.25) AS q25, quantile_cont(w, 0.5) AS median, quantile_cont(w, 0.75) AS q75,
       max(CASE WHEN i = round_even(0.5 * (n - 1), 0) THEN w END) AS median_nearest
FROM s GROUP BY service_level
