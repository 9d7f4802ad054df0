-- Change records per arrival hour, every hour of the span present.
WITH h AS (SELECT unnest(generate_series(date_trunc('hour', min(arrival_ts)), date_trunc('hour', max(arrival_ts)), INTERVAL 1 HOUR)) AS hour_start FROM milestone_changes),
g AS (SELECT date_trunc('hour', arrival_ts) AS hour_start, count(*) AS records, count(DISTINCT event_id) AS distinct_records,
             count(DISTINCT json_extract_string(new_image, '$.FK_OrderNo.S')) AS orders FROM milestone_changes GROUP BY ALL)
SELECT h.hour_start, coalesce(records, 0) AS records, coalesce(distinct_records, 0) AS distinct_records, coalesce(orders, 0) AS orders
FROM h LEFT JOIN g USING (hour_start)
