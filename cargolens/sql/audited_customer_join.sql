-- Feed and map rows per key pair, with a match marker and the many-to-one check.
WITH f AS (SELECT bill_to_nbr AS cust_nbr, source_system, count(*) AS n FROM feed_rows
           WHERE bill_to_nbr IS NOT NULL AND source_system IS NOT NULL GROUP BY ALL),
m AS (SELECT cust_nbr, source_system, count(*) AS n FROM customer_map
      WHERE cust_nbr IS NOT NULL AND source_system IS NOT NULL GROUP BY ALL)
SELECT coalesce(f.cust_nbr, m.cust_nbr) AS cust_nbr, coalesce(f.source_system, m.source_system) AS source_system,
       coalesce(f.n, 0) AS feed_rows, coalesce(m.n, 0) AS map_rows,
       CASE WHEN f.n > 0 AND m.n > 0 THEN 'both' WHEN f.n > 0 THEN 'left_only' ELSE 'right_only' END AS marker,
       coalesce(m.n, 0) <= 1 AS many_to_one_ok
FROM f FULL OUTER JOIN m ON f.cust_nbr = m.cust_nbr AND f.source_system = m.source_system
