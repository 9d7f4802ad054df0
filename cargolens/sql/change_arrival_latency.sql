-- Latency percentiles from event time to arrival per stop and arrival day.
WITH d AS (SELECT event_id, arrival_ts, json_extract_string(new_image, '$.FK_OrderNo.S') AS order_no, json_extract_string(new_image, '$.FK_OrderStatusId.S') AS status, json_extract_string(new_image, '$.EventDateTime.S') AS event_text FROM (SELECT * FROM milestone_changes QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq_nbr) = 1)),
r AS (SELECT CASE WHEN status IN ('APU','SER','COB','REF','APL','WEB','SOS','SDE','DGW','TTC','NEW','SRS','TPC','PUP','CAN','OSD','RCS','LOD') THEN 1 WHEN status IN ('AAG','AAO','AAD','OFD','ADL','DEL','ED','APD','DAR','HAW','DAS') THEN 2 END AS stop, CAST(arrival_ts AS DATE) AS day, epoch_us(arrival_ts - CASE WHEN regexp_full_match(event_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') THEN try_strptime(event_text, '%Y-%m-%d %H:%M:%S.%g') END) / 1e6 AS latency
      FROM d WHERE event_text <> '1900-01-01 00:00:00.000')
SELECT stop, day, count(*) AS n, quantile_cont(latency, 0.5) AS p50, quantile_cont(latency, 0.95) AS p95, max(latency) AS max,
       count(*) FILTER (WHERE latency > 86400) AS late_1d
FROM r WHERE stop IS NOT NULL AND latency IS NOT NULL GROUP BY stop, day
