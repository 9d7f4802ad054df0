-- Service level by file kind: counts and share of the kind.
WITH g AS (SELECT service_level, kind, count(*) AS n FROM (SELECT *, CASE WHEN regexp_matches(file_path, '/prod-[^/]*?-diff\.csv000[^/]*$') THEN CASE WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%shipment-info%' THEN 'shipment-info' WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%customer-invoices%' THEN 'customer-invoices' WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%shipment-milestone%' THEN 'shipment-milestone' END END AS kind FROM feed_rows)
           WHERE service_level IS NOT NULL AND kind IS NOT NULL GROUP BY ALL)
SELECT service_level, kind, n, n / sum(n) OVER (PARTITION BY kind) AS share_of_kind FROM g
