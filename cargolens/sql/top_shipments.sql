-- Shipments ranked by feed rows, ties sharing the lowest rank, rank at most ten.
SELECT * FROM (SELECT file_nbr, count(*) AS rows, CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
               FROM feed_rows WHERE file_nbr IS NOT NULL GROUP BY file_nbr) WHERE rank <= 10
