-- Each order's status at the end of every day from its first change to the last arrival day.
WITH d AS (SELECT event_id, seq_nbr, arrival_ts, json_extract_string(new_image, '$.FK_OrderNo.S') AS order_no, json_extract_string(new_image, '$.FK_OrderStatusId.S') AS status, json_extract_string(new_image, '$.EventDateTime.S') AS event_text FROM (SELECT * FROM milestone_changes QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq_nbr) = 1)),
k AS (SELECT * FROM d WHERE order_no IS NOT NULL AND status IN ('APU','SER','COB','AAG','REF','APL','WEB','AAO','AAD','SOS','SDE','DGW','TTC','NEW','SRS','TPC','PUP','OFD','CAN','OSD','RCS','ADL','LOD','DEL','ED','APD','DAR','HAW','DAS')),
per_day AS (SELECT order_no, CAST(arrival_ts AS DATE) AS day, arg_max(status, (arrival_ts, seq_nbr, event_id)) AS s FROM k GROUP BY ALL),
last_day AS (SELECT CAST(max(arrival_ts) AS DATE) AS m FROM milestone_changes),
grid AS (SELECT order_no, CAST(unnest(generate_series(min(day), (SELECT m FROM last_day), INTERVAL 1 DAY)) AS DATE) AS day FROM per_day GROUP BY order_no)
SELECT g.order_no, g.day, last_value(p.s IGNORE NULLS) OVER (PARTITION BY g.order_no ORDER BY g.day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS status,
       p.s IS NOT NULL AS observed
FROM grid g LEFT JOIN per_day p USING (order_no, day)
