-- When open orders without a promised arrival should be delivered, by the median time of delivered orders from the same status.
WITH c AS (SELECT event_id, seq_nbr, json_extract_string(new_image, '$.FK_OrderNo.S') AS order_no,
                json_extract_string(new_image, '$.FK_OrderStatusId.S') AS status, json_extract_string(new_image, '$.EventDateTime.S') AS event_text
         FROM milestone_changes QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq_nbr) = 1),
v AS (SELECT *, CASE WHEN regexp_full_match(event_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') AND event_text <> '1900-01-01 00:00:00.000' THEN try_strptime(event_text, '%Y-%m-%d %H:%M:%S.%g') END AS t
      FROM c WHERE order_no IS NOT NULL AND status IN ('APU', 'SER', 'COB', 'AAG', 'REF', 'APL', 'WEB', 'AAO', 'AAD', 'SOS', 'SDE', 'DGW', 'TTC', 'NEW', 'SRS', 'TPC', 'PUP', 'OFD', 'CAN', 'OSD', 'RCS', 'ADL', 'LOD', 'DEL', 'ED', 'APD', 'DAR', 'HAW', 'DAS')),
done AS (SELECT order_no, min(t) AS delivered FROM v WHERE status = 'DEL' AND t IS NOT NULL GROUP BY order_no),
took AS (SELECT order_no, status, epoch_us(any_value(delivered)) - epoch_us(max(t)) AS us FROM v JOIN done USING (order_no) WHERE t < delivered GROUP BY order_no, status),
typical AS (SELECT status, count(*) AS n, median(us) AS us FROM took GROUP BY status),
latest AS (SELECT * FROM v WHERE t IS NOT NULL QUALIFY row_number() OVER (PARTITION BY order_no ORDER BY t DESC, seq_nbr DESC, event_id DESC) = 1)
SELECT h.order_no, l.status, l.t, coalesce(n, 0), us / 3.6e9, l.t + to_microseconds(CAST(us AS BIGINT))
FROM order_headers h JOIN latest l ON l.order_no = CAST(h.order_no AS VARCHAR) LEFT JOIN typical USING (status)
WHERE l.order_no NOT IN (SELECT order_no FROM c WHERE status IN ('DEL', 'CAN') AND order_no IS NOT NULL)
  AND (CASE WHEN regexp_full_match(eta_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') AND eta_datetime <> '1900-01-01 00:00:00.000' THEN try_strptime(eta_datetime, '%Y-%m-%d %H:%M:%S.%g') END) IS NULL
