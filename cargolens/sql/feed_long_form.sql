-- One row per non-null feed cell.
SELECT file_path, line_no, column_name, value FROM
  (UNPIVOT feed_rows ON COLUMNS(* EXCLUDE (file_path, line_no)) INTO NAME column_name VALUE value)
