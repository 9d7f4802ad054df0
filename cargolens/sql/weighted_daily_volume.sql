-- Triangular-weighted 3-day moving average of daily change counts per stop.
WITH d AS (SELECT event_id, arrival_ts, json_extract_string(new_image, '$.FK_OrderNo.S') AS order_no, json_extract_string(new_image, '$.FK_OrderStatusId.S') AS status, json_extract_string(new_image, '$.EventDateTime.S') AS event_text FROM (SELECT * FROM milestone_changes QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq_nbr) = 1)),
r AS (SELECT CASE WHEN status IN ('APU','SER','COB','REF','APL','WEB','SOS','SDE','DGW','TTC','NEW','SRS','TPC','PUP','CAN','OSD','RCS','LOD') THEN 1 WHEN status IN ('AAG','AAO','AAD','OFD','ADL','DEL','ED','APD','DAR','HAW','DAS') THEN 2 END AS stop, CAST(arrival_ts AS DATE) AS day FROM d),
g AS (SELECT stop, day, count(*) AS records FROM r WHERE stop IS NOT NULL GROUP BY ALL),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM r WHERE stop IS NOT NULL),
grid AS (SELECT s.stop, days.day FROM (SELECT DISTINCT stop FROM g) s, days)
SELECT grid.stop, grid.day, coalesce(records, 0) AS records,
       (lag(coalesce(records, 0), 2) OVER w + 2 * lag(coalesce(records, 0), 1) OVER w + 3 * coalesce(records, 0)) / 6.0 AS wma3
FROM grid LEFT JOIN g USING (stop, day) WINDOW w AS (PARTITION BY grid.stop ORDER BY grid.day)
