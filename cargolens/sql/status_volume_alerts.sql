-- Daily records per status against the decayed mean and deviation of all earlier days.
WITH d AS (SELECT event_id, arrival_ts, json_extract_string(new_image, '$.FK_OrderNo.S') AS order_no, json_extract_string(new_image, '$.FK_OrderStatusId.S') AS status, json_extract_string(new_image, '$.EventDateTime.S') AS event_text FROM (SELECT * FROM milestone_changes QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq_nbr) = 1)),
k AS (SELECT status, CAST(arrival_ts AS DATE) AS day FROM d WHERE status IN ('APU','SER','COB','REF','APL','WEB','SOS','SDE','DGW','TTC','NEW','SRS','TPC','PUP','CAN','OSD','RCS','LOD','AAG','AAO','AAD','OFD','ADL','DEL','ED','APD','DAR','HAW','DAS')),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM k),
g AS (SELECT status, day, count(*) AS records FROM k GROUP BY ALL),
x AS (SELECT s.status, days.day, coalesce(records, 0) AS records FROM (SELECT DISTINCT status FROM k) s CROSS JOIN days LEFT JOIN g USING (status, day)),
p AS (SELECT a.status, a.day, b.records AS x, pow(0.5, (a.day - b.day) / 7.0) AS w FROM x a JOIN x b ON a.status = b.status AND b.day < a.day),
m AS (SELECT status, day, sum(w * x) / sum(w) AS expected, sum(w) AS w1, sum(w * w) AS w2, count(*) AS n, count(DISTINCT x) AS nx FROM p GROUP BY ALL),
v AS (SELECT status, day, any_value(expected) AS expected, CASE WHEN any_value(n) > 1 THEN CASE WHEN any_value(nx) = 1 THEN 0 ELSE sqrt(sum(w * (x - expected) ** 2) * any_value(w1) / (any_value(w1) ** 2 - any_value(w2))) END END AS spread FROM p JOIN m USING (status, day) GROUP BY ALL)
SELECT x.status, x.day, records, expected, spread, coalesce(abs(records - expected) > 3 * spread AND abs(records - expected) > 0.5, false) AS alert
FROM x LEFT JOIN v USING (status, day)
