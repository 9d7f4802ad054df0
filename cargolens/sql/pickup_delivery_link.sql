-- Daily pickup-side and delivery-side records with their decayed covariance and correlation.
WITH d AS (SELECT event_id, arrival_ts, json_extract_string(new_image, '$.FK_OrderNo.S') AS order_no, json_extract_string(new_image, '$.FK_OrderStatusId.S') AS status, json_extract_string(new_image, '$.EventDateTime.S') AS event_text FROM (SELECT * FROM milestone_changes QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq_nbr) = 1)),
k AS (SELECT CAST(arrival_ts AS DATE) AS day, status IN ('APU','SER','COB','REF','APL','WEB','SOS','SDE','DGW','TTC','NEW','SRS','TPC','PUP','CAN','OSD','RCS','LOD') AS pickup FROM d WHERE status IN ('APU','SER','COB','REF','APL','WEB','SOS','SDE','DGW','TTC','NEW','SRS','TPC','PUP','CAN','OSD','RCS','LOD','AAG','AAO','AAD','OFD','ADL','DEL','ED','APD','DAR','HAW','DAS')),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM k),
x AS (SELECT days.day, count(*) FILTER (pickup) AS pickups, count(*) FILTER (NOT pickup) AS deliveries FROM days LEFT JOIN k USING (day) GROUP BY ALL),
p AS (SELECT a.day, b.pickups AS x, b.deliveries AS y, pow(1 - 2 / 15.0, a.day - b.day) AS w FROM x a JOIN x b ON b.day <= a.day),
m AS (SELECT day, sum(w * x) / sum(w) AS mx, sum(w * y) / sum(w) AS my, sum(w) AS w1, sum(w * w) AS w2, count(*) AS n, least(count(DISTINCT x), count(DISTINCT y)) AS nv FROM p GROUP BY ALL),
s AS (SELECT day, sum(w * (x - mx) * (y - my)) AS s, sum(w * (x - mx) ** 2) AS sx, sum(w * (y - my) ** 2) AS sy FROM p JOIN m USING (day) GROUP BY ALL)
SELECT day, pickups, deliveries, CASE WHEN n > 1 THEN s * w1 / (w1 ** 2 - w2) END AS cov, CASE WHEN nv > 1 THEN s / sqrt(sx * sy) END AS corr
FROM x JOIN m USING (day) JOIN s USING (day)
