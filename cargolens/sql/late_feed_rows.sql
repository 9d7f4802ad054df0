-- Feed rows whose event time is more than seven days before the file's name stamp.
WITH r AS (
  SELECT file_path, line_no, file_nbr, record_type, CASE WHEN regexp_full_match(event_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{3})?') AND NOT starts_with(event_date, '1900-01-01 00:00:00') THEN try_strptime(event_date, ['%Y-%m-%d %H:%M:%S.%g', '%Y-%m-%d %H:%M:%S']) END AS event_time,
         try_strptime(regexp_extract(regexp_extract(file_path, '[^/]*$'), '-(\d{8}T\d{4})-', 1), '%Y%m%dT%H%M') AS file_time
  FROM feed_rows)
SELECT *, CAST(floor(epoch_us(file_time - event_time) / 3600000000.0) AS BIGINT) AS lag_hours FROM r
WHERE file_time IS NOT NULL AND event_time IS NOT NULL AND epoch_us(file_time - event_time) > 604800000000
