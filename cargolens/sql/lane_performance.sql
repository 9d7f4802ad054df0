-- Deliveries, punctuality and duration per pair of shipper and consignee state.
WITH c AS (SELECT event_id, arrival_ts, json_extract_string(new_image, '$.FK_OrderNo.S') AS order_no,
                json_extract_string(new_image, '$.FK_OrderStatusId.S') AS status, json_extract_string(new_image, '$.EventDateTime.S') AS event_text
         FROM milestone_changes QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq_nbr) = 1),
o AS (SELECT order_no, min(t) AS first_t, min(t) FILTER (WHERE status = 'DEL') AS done
      FROM (SELECT *, CASE WHEN regexp_full_match(event_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') AND event_text <> '1900-01-01 00:00:00.000' THEN try_strptime(event_text, '%Y-%m-%d %H:%M:%S.%g') END AS t FROM c WHERE status IN ('APU', 'SER', 'COB', 'AAG', 'REF', 'APL', 'WEB', 'AAO', 'AAD', 'SOS', 'SDE', 'DGW', 'TTC', 'NEW', 'SRS', 'TPC', 'PUP', 'OFD', 'CAN', 'OSD', 'RCS', 'ADL', 'LOD', 'DEL', 'ED', 'APD', 'DAR', 'HAW', 'DAS')) WHERE t IS NOT NULL AND order_no IS NOT NULL GROUP BY order_no),
s AS (SELECT order_no, min(upper(trim(ship_state, ' '))) AS st FROM shippers WHERE trim(ship_state, ' ') <> '' GROUP BY order_no),
k AS (SELECT order_no, min(upper(trim(con_state, ' '))) AS st FROM consignees WHERE trim(con_state, ' ') <> '' GROUP BY order_no),
j AS (SELECT coalesce(s.st, '') AS a, coalesce(k.st, '') AS b, done, epoch_us(done - first_t) / 3.6e9 AS hours, CASE WHEN regexp_full_match(eta_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') AND eta_datetime <> '1900-01-01 00:00:00.000' THEN try_strptime(eta_datetime, '%Y-%m-%d %H:%M:%S.%g') END AS eta
      FROM order_headers h JOIN o ON CAST(h.order_no AS VARCHAR) = o.order_no
      LEFT JOIN s ON s.order_no = h.order_no LEFT JOIN k ON k.order_no = h.order_no)
SELECT a, b, count(*), count(done), count(*) FILTER (WHERE done IS NOT NULL AND eta IS NOT NULL), count(*) FILTER (WHERE done <= eta),
       count(*) FILTER (WHERE done <= eta) / nullif(count(*) FILTER (WHERE done IS NOT NULL AND eta IS NOT NULL), 0), median(hours)
FROM j GROUP BY a, b
