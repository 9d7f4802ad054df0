-- Changes whose event time lies in the 24 hours up to the order's promised arrival.
WITH d AS (SELECT event_id, json_extract_string(new_image, '$.FK_OrderNo.S') AS order_no, json_extract_string(new_image, '$.FK_OrderStatusId.S') AS status, json_extract_string(new_image, '$.EventDateTime.S') AS event_text FROM (SELECT * FROM milestone_changes QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq_nbr) = 1)),
c AS (SELECT event_id, order_no, CASE WHEN regexp_full_match(event_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') THEN try_strptime(event_text, '%Y-%m-%d %H:%M:%S.%g') END AS event_time FROM d WHERE event_text <> '1900-01-01 00:00:00.000'),
h AS (SELECT order_no AS o, CAST(order_no AS VARCHAR) AS ot,
             CASE WHEN regexp_full_match(eta_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') THEN try_strptime(eta_datetime, '%Y-%m-%d %H:%M:%S.%g') END AS eta
      FROM order_headers WHERE eta_datetime <> '1900-01-01 00:00:00.000')
SELECT event_id, o AS order_no, event_time, eta, epoch_us(eta - event_time) / 3600000000.0 AS hours_before
FROM c JOIN h ON c.order_no = h.ot
WHERE event_time IS NOT NULL AND eta IS NOT NULL AND event_time <= eta AND event_time > eta - INTERVAL 24 HOUR
