-- Each arrived feed file once, with its arrival and its place among files of the same stamp.
WITH n AS (SELECT file_path, min(notified_at) AS arrived_at, max(notified_at) AS last_upload_at
           FROM file_notices WHERE starts_with(event_name, 'ObjectCreated:') GROUP BY file_path),
f AS (SELECT file_path, count(*) AS n_rows FROM feed_rows GROUP BY file_path),
j AS (SELECT file_path, arrived_at, last_upload_at, coalesce(n_rows, 0) AS n_rows,
             nullif(regexp_extract(file_path, '[^/]*-([^-/]*)-[^-/]*-[^-/]*-diff\.csv000$', 1), '') AS stamp
      FROM n FULL JOIN f USING (file_path) WHERE file_path LIKE '%.csv000')
SELECT file_path, stamp, arrived_at, last_upload_at, n_rows,
       CASE WHEN stamp IS NOT NULL THEN row_number() OVER (PARTITION BY stamp ORDER BY arrived_at NULLS LAST, file_path) END
FROM j
