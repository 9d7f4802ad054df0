-- The first two and last two changes of each order with positions from both ends.
WITH d AS (SELECT event_id, seq_nbr, arrival_ts, json_extract_string(new_image, '$.FK_OrderNo.S') AS order_no, json_extract_string(new_image, '$.FK_OrderStatusId.S') AS status, json_extract_string(new_image, '$.EventDateTime.S') AS event_text FROM (SELECT * FROM milestone_changes QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq_nbr) = 1)),
p AS (SELECT event_id, order_no,
             row_number() OVER (PARTITION BY order_no ORDER BY arrival_ts, seq_nbr, event_id) AS head_pos,
             row_number() OVER (PARTITION BY order_no ORDER BY arrival_ts DESC, seq_nbr DESC, event_id DESC) AS tail_pos
      FROM d WHERE order_no IS NOT NULL)
SELECT * FROM p WHERE head_pos <= 2 OR tail_pos <= 2
