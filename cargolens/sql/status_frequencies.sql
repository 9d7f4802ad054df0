-- Count and share of every status text over all change rows, flagging every tied mode.
WITH g AS (SELECT json_extract_string(new_image, '$.FK_OrderStatusId.S') AS status, count(*) AS n FROM milestone_changes GROUP BY ALL)
SELECT status, n, n / (SELECT count(*) FROM milestone_changes) AS share,
       status IS NOT NULL AND n = (SELECT max(n) FROM g WHERE status IS NOT NULL) AS is_mode
FROM g
