-- Per order: changes and distinct statuses in the 24 hours up to and including each arrival.
WITH d AS (SELECT event_id, seq_nbr, arrival_ts, json_extract_string(new_image, '$.FK_OrderNo.S') AS order_no, json_extract_string(new_image, '$.FK_OrderStatusId.S') AS status, json_extract_string(new_image, '$.EventDateTime.S') AS event_text FROM (SELECT * FROM milestone_changes QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq_nbr) = 1))
SELECT a.event_id, a.order_no, count(*) AS changes_24h, count(DISTINCT b.status) AS distinct_status_24h
FROM d a JOIN d b ON a.order_no = b.order_no AND b.arrival_ts <= a.arrival_ts AND b.arrival_ts > a.arrival_ts - INTERVAL 24 HOUR
WHERE a.order_no IS NOT NULL GROUP BY a.event_id, a.order_no
