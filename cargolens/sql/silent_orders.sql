-- Changes after which an open order had no other for two days.
WITH c AS (SELECT event_id, arrival_ts, json_extract_string(new_image, '$.FK_OrderNo.S') AS order_no,
                json_extract_string(new_image, '$.FK_OrderStatusId.S') AS status, json_extract_string(new_image, '$.EventDateTime.S') AS event_text
         FROM milestone_changes QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq_nbr) = 1),
n AS (SELECT event_id, order_no, status, arrival_ts,
             count(*) OVER (PARTITION BY order_no ORDER BY arrival_ts RANGE BETWEEN CURRENT ROW AND INTERVAL 48 HOUR FOLLOWING)
             - count(*) OVER (PARTITION BY order_no, arrival_ts) AS later,
             coalesce(bool_or(status IN ('DEL', 'CAN')) OVER (PARTITION BY order_no ORDER BY arrival_ts), false) AS closed
      FROM c WHERE order_no IS NOT NULL)
SELECT event_id, order_no, status, later, closed,
       later = 0 AND NOT closed AND arrival_ts + INTERVAL 48 HOUR <= (SELECT max(arrival_ts) FROM milestone_changes) FROM n
