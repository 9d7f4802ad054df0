-- Rows of shipments with at least three NEW rows in a file, with their group's share of the file.
WITH g AS (SELECT file_path, file_nbr, count(*) FILTER (WHERE record_type = 'NEW') AS new_rows, count(*) AS group_rows
           FROM feed_rows WHERE file_nbr IS NOT NULL GROUP BY ALL),
f AS (SELECT file_path, count(*) AS n FROM feed_rows GROUP BY ALL)
SELECT r.file_path, r.line_no, r.file_nbr, g.new_rows, g.group_rows, g.group_rows / f.n AS file_share
FROM feed_rows r JOIN g USING (file_path, file_nbr) JOIN f USING (file_path) WHERE g.new_rows >= 3
