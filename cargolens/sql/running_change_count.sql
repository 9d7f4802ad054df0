-- Per order in arrival order: running count of changes and of delivery-side (stop 2) statuses.
WITH d AS (SELECT event_id, seq_nbr, arrival_ts, json_extract_string(new_image, '$.FK_OrderNo.S') AS order_no, json_extract_string(new_image, '$.FK_OrderStatusId.S') AS status, json_extract_string(new_image, '$.EventDateTime.S') AS event_text FROM (SELECT * FROM milestone_changes QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq_nbr) = 1))
SELECT event_id, order_no, row_number() OVER w AS running_changes,
       sum(CASE WHEN status IN ('AAG','AAO','AAD','OFD','ADL','DEL','ED','APD','DAR','HAW','DAS') THEN 1 ELSE 0 END) OVER w AS running_stop2,
       min(arrival_ts) OVER w AS first_arrival
FROM d WHERE order_no IS NOT NULL WINDOW w AS (PARTITION BY order_no ORDER BY arrival_ts, seq_nbr, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
