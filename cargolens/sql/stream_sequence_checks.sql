-- Per order: unique sequence numbers rising with arrival; per file: a gapless line run.
WITH c AS (SELECT json_extract_string(new_image, '$.FK_OrderNo.S') AS o, seq_nbr, arrival_ts FROM milestone_changes),
l AS (SELECT o, arrival_ts, lag(arrival_ts) OVER (PARTITION BY o ORDER BY seq_nbr, arrival_ts) AS prev, seq_nbr FROM c WHERE o IS NOT NULL)
SELECT 'order' AS scope, o AS subject, count(*) = count(DISTINCT seq_nbr) AS "unique",
       bool_and(prev IS NULL OR prev <= arrival_ts) AS monotonic FROM l GROUP BY o
UNION ALL
SELECT 'file', file_path, count(*) = count(DISTINCT line_no),
       count(*) = count(DISTINCT line_no) AND min(line_no) = 1 AND max(line_no) = count(*) FROM feed_rows GROUP BY file_path
