-- Per order: time since the previous change and whether the status changed.
WITH d AS (SELECT event_id, seq_nbr, arrival_ts, json_extract_string(new_image, '$.FK_OrderNo.S') AS order_no, json_extract_string(new_image, '$.FK_OrderStatusId.S') AS status, json_extract_string(new_image, '$.EventDateTime.S') AS event_text FROM (SELECT * FROM milestone_changes QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq_nbr) = 1))
SELECT event_id, order_no, status, lag(status) OVER w AS prev_status,
       epoch_us(arrival_ts - lag(arrival_ts) OVER w) / 1e6 AS gap_seconds,
       CASE WHEN lag(arrival_ts) OVER w IS NOT NULL THEN status IS DISTINCT FROM lag(status) OVER w END AS status_changed
FROM d WHERE order_no IS NOT NULL WINDOW w AS (PARTITION BY order_no ORDER BY arrival_ts, seq_nbr, event_id)
