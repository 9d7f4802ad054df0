-- Changes and orders per shift ending at 6 and 18 o'clock in Chicago.
WITH c AS (SELECT event_id, arrival_ts, json_extract_string(new_image, '$.FK_OrderNo.S') AS order_no,
                json_extract_string(new_image, '$.FK_OrderStatusId.S') AS status, json_extract_string(new_image, '$.EventDateTime.S') AS event_text
         FROM milestone_changes QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq_nbr) = 1),
l AS (SELECT order_no, arrival_ts AT TIME ZONE 'America/Chicago' - INTERVAL 6 HOUR AS t FROM c),
e AS (SELECT order_no, make_timestamp(CAST(ceil(epoch_us(t) / 43200000000) AS BIGINT) * 43200000000) + INTERVAL 6 HOUR AS local_end FROM l),
g AS (SELECT unnest(generate_series(min(local_end), max(local_end), INTERVAL 12 HOUR)) AS local_end FROM e),
w AS (SELECT local_end, count(*) AS n, count(DISTINCT order_no) AS orders FROM e GROUP BY local_end),
s AS (SELECT (local_end AT TIME ZONE 'America/Chicago') AT TIME ZONE 'UTC' AS shift_end,
             ((local_end - INTERVAL 12 HOUR) AT TIME ZONE 'America/Chicago') AT TIME ZONE 'UTC' AS shift_start,
             coalesce(n, 0) AS n, coalesce(orders, 0) AS orders FROM g LEFT JOIN w USING (local_end))
SELECT shift_end, n, orders, n / (epoch_us(shift_end - shift_start) / 3.6e9) FROM s
