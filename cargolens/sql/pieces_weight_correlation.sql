-- Covariance and Pearson, Spearman and Kendall tau-b correlation of pieces and weight per service level.
WITH r AS (SELECT service_level, CAST(CASE WHEN regexp_full_match(pieces, '\s*[+-]?\d+(\.0+)?\s*') THEN TRY_CAST(regexp_replace(trim(pieces), '\.0+$', '') AS INTEGER) END AS DOUBLE) AS x, TRY_CAST(CASE WHEN regexp_full_match(replace(weight_lb, ',', ''), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN trim(replace(weight_lb, ',', '')) END AS DOUBLE) AS y
           FROM (SELECT *, CASE WHEN regexp_matches(file_path, '/prod-[^/]*?-diff\.csv000[^/]*$') THEN CASE WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%shipment-info%' THEN 'shipment-info' WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%customer-invoices%' THEN 'customer-invoices' WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%shipment-milestone%' THEN 'shipment-milestone' END END AS kind FROM feed_rows) WHERE kind = 'shipment-info'),
p AS (SELECT service_level, x, y, row_number() OVER () AS rid FROM r WHERE service_level IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL),
rk AS (SELECT *, avg(rx0) OVER (PARTITION BY service_level, x) AS rx, avg(ry0) OVER (PARTITION BY service_level, y) AS ry FROM (
        SELECT *, row_number() OVER (PARTITION BY service_level ORDER BY x) AS rx0, row_number() OVER (PARTITION BY service_level ORDER BY y) AS ry0 FROM p)),
k AS (SELECT a.service_level, sum(sign(a.x - b.x) * sign(a.y - b.y)) AS s,
             count(*) FILTER (WHERE a.x = b.x) AS tx, count(*) FILTER (WHERE a.y = b.y) AS ty, count(*) AS pairs
      FROM p a JOIN p b ON a.service_level = b.service_level AND a.rid < b.rid GROUP BY a.service_level),
g AS (SELECT service_level, count(*) AS n, covar_samp(x, y) AS cov, stddev_samp(x) AS sx, stddev_samp(y) AS sy,
             covar_samp(rx, ry) AS crk, stddev_samp(rx) AS srx, stddev_samp(ry) AS sry FROM rk GROUP BY service_level)
SELECT g.service_level, n, CASE WHEN n >= 2 THEN cov END AS cov,
       CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN cov / (sx * sy) END AS pearson,
       CASE WHEN n >= 2 AND srx > 0 AND sry > 0 THEN crk / (srx * sry) END AS spearman,
       CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN s / sqrt((pairs - tx) * (pairs - ty)) END AS kendall
FROM g LEFT JOIN k USING (service_level)
