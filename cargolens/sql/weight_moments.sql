-- Sample variance, deviation, standard error, skew and excess kurtosis of weights per service level.
WITH r AS (SELECT service_level, TRY_CAST(CASE WHEN regexp_full_match(replace(weight_lb, ',', ''), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN trim(replace(weight_lb, ',', '')) END AS DOUBLE) AS w FROM (SELECT *, CASE WHEN regexp_matches(file_path, '/prod-[^/]*?-diff\.csv000[^/]*$') THEN CASE WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%shipment-info%' THEN 'shipment-info' WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%customer-invoices%' THEN 'customer-invoices' WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%shipment-milestone%' THEN 'shipment-milestone' END END AS kind FROM feed_rows) WHERE kind = 'shipment-info'),
g AS (SELECT service_level, count(w) AS n, var_samp(w) AS v, stddev_samp(w) AS s, skewness(w) AS sk, kurtosis(w) AS ku, var_pop(w) AS vp
      FROM r WHERE service_level IS NOT NULL AND w IS NOT NULL GROUP BY service_level)
SELECT service_level, n, CASE WHEN n >= 2 THEN v END AS var, CASE WHEN n >= 2 THEN s END AS std,
       CASE WHEN n >= 2 THEN s / sqrt(n) END AS sem,
       CASE WHEN n < 3 THEN NULL WHEN vp = 0 THEN 0.0 ELSE sk END AS skew,
       CASE WHEN n < 4 THEN NULL WHEN vp = 0 THEN 0.0 ELSE ku END AS kurt
FROM g
