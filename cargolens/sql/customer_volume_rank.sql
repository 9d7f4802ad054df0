-- Bill-to customers ranked by row count within each file kind.
WITH g AS (SELECT kind, bill_to_nbr, count(*) AS rows FROM (SELECT *, CASE WHEN regexp_matches(file_path, '/prod-[^/]*?-diff\.csv000[^/]*$') THEN CASE WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%shipment-info%' THEN 'shipment-info' WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%customer-invoices%' THEN 'customer-invoices' WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%shipment-milestone%' THEN 'shipment-milestone' END END AS kind FROM feed_rows)
           WHERE kind IS NOT NULL AND bill_to_nbr IS NOT NULL AND bill_to_nbr <> '' GROUP BY ALL)
SELECT kind, bill_to_nbr, rows,
       rank() OVER w + (count(*) OVER (PARTITION BY kind, rows) - 1) / 2.0 AS rank_avg,
       rank() OVER w AS rank_min, dense_rank() OVER w AS rank_dense,
       row_number() OVER (PARTITION BY kind ORDER BY rows DESC, bill_to_nbr) AS rank_first,
       (rank() OVER w + (count(*) OVER (PARTITION BY kind, rows) - 1) / 2.0) / count(*) OVER (PARTITION BY kind) AS pct
FROM g WINDOW w AS (PARTITION BY kind ORDER BY rows DESC)
