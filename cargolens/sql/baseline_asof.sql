-- For each NEW row, the latest OLD row of the same shipment at or before its event time.
WITH r AS (SELECT file_path, line_no, file_nbr, record_type, CASE WHEN regexp_full_match(event_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{3})?') AND NOT starts_with(event_date, '1900-01-01 00:00:00') THEN try_strptime(event_date, ['%Y-%m-%d %H:%M:%S.%g', '%Y-%m-%d %H:%M:%S']) END AS t FROM feed_rows),
l AS (SELECT * FROM r WHERE record_type = 'NEW' AND t IS NOT NULL),
o AS (SELECT * FROM r WHERE record_type = 'OLD' AND t IS NOT NULL AND file_nbr IS NOT NULL),
m AS (SELECT l.file_path, l.line_no, o.file_path AS ofp, o.line_no AS oln, o.t AS ot,
             row_number() OVER (PARTITION BY l.file_path, l.line_no ORDER BY o.t DESC, o.file_path DESC, o.line_no DESC) AS rk
      FROM l JOIN o ON l.file_nbr = o.file_nbr AND o.t <= l.t)
SELECT l.file_path, l.line_no, l.file_nbr, l.t AS new_time, m.ofp AS old_file_path, m.oln AS old_line_no, m.ot AS old_time
FROM l LEFT JOIN (SELECT * FROM m WHERE rk = 1) m USING (file_path, line_no)
