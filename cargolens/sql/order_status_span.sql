-- First and last status per order and open-high-low-close of its stop numbers.
WITH d AS (SELECT event_id, seq_nbr, arrival_ts, json_extract_string(new_image, '$.FK_OrderNo.S') AS order_no, json_extract_string(new_image, '$.FK_OrderStatusId.S') AS status, json_extract_string(new_image, '$.EventDateTime.S') AS event_text FROM (SELECT * FROM milestone_changes QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq_nbr) = 1)),
r AS (SELECT *, CASE WHEN status IN ('APU','SER','COB','REF','APL','WEB','SOS','SDE','DGW','TTC','NEW','SRS','TPC','PUP','CAN','OSD','RCS','LOD') THEN 1 WHEN status IN ('AAG','AAO','AAD','OFD','ADL','DEL','ED','APD','DAR','HAW','DAS') THEN 2 END AS stop, CASE WHEN regexp_full_match(event_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') THEN try_strptime(event_text, '%Y-%m-%d %H:%M:%S.%g') END AS t FROM d)
SELECT order_no, arg_min(status, (t, seq_nbr, event_id)) AS first_status, arg_max(status, (t, seq_nbr, event_id)) AS last_status,
       arg_min(stop, (t, seq_nbr, event_id)) AS stop_open, max(stop) AS stop_high, min(stop) AS stop_low,
       arg_max(stop, (t, seq_nbr, event_id)) AS stop_close, count(*) AS changes
FROM r WHERE order_no IS NOT NULL AND stop IS NOT NULL AND event_text <> '1900-01-01 00:00:00.000' AND t IS NOT NULL
GROUP BY order_no
