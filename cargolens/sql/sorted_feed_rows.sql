-- Global position of every feed row by shipment, newest event first, then file and line.
SELECT file_path, line_no, file_nbr, t AS event_time,
       row_number() OVER (ORDER BY file_nbr ASC NULLS LAST, t DESC NULLS LAST, file_path, line_no) AS position
FROM (SELECT *, CASE WHEN regexp_full_match(event_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{3})?') AND NOT starts_with(event_date, '1900-01-01 00:00:00') THEN try_strptime(event_date, ['%Y-%m-%d %H:%M:%S.%g', '%Y-%m-%d %H:%M:%S']) END AS t FROM feed_rows)
