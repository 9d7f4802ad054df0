-- Final processing state of every change record.
WITH ledger AS (
WITH c AS (
  SELECT event_id, seq_nbr,
         coalesce(json_extract_string(new_image, '$.FK_OrderNo.S'), '') AS o,
         coalesce(json_extract_string(new_image, '$.FK_OrderStatusId.S'), '') AS st,
         coalesce(json_extract_string(new_image, '$.EventDateTime.S'), '') AS et,
         coalesce(json_extract_string(new_image, '$.ProcessState.S'), '') AS ps,
         coalesce(json_extract_string(new_image, '$.UUid.S'), '') AS u
  FROM milestone_changes),
codes(code, descr, stop) AS (VALUES
  ('APU','PICK UP ATTEMPT',1),('SER','SHIPMENT EN ROUTE',1),('COB','INTRANSIT',1),('AAG','ARRIVED AT DESTINATION GATEWAY',2),
  ('REF','SHIPMENT REFUSED',1),('APL','ONSITE',1),('WEB','NEW WEB SHIPMENT',1),('AAO','ARRIVED AT OMNI DESTINATION',2),
  ('AAD','ARRIVED AT DESTINATION',2),('SOS','EMERGENCY WEATHER DELAY',1),('SDE','SHIPMENT DELAYED',1),
  ('DGW','SHIPMENT DEPARTED GATEWAY',1),('TTC','LOADED',1),('NEW','NEW SHIPMENT',1),('SRS','SHIPMENT RETURNED TO SHIPPER',1),
  ('TPC','TRANSFER TO PARTNER CARRIER',1),('PUP','PICKED UP',1),('OFD','OUT FOR DELIVERY',2),('CAN','CANCELLED',1),
  ('OSD','SHIPMENT DAMAGED',1),('RCS','RECONSIGNED',1),('ADL','DELIVERY ATTEMPTED',2),('LOD','LOADED',1),
  ('DEL','DELIVERED',2),('ED','ESTIMATED DELIVERY',2),('APD','DELIVERY APPOINTMENT SCHEDULED',2),
  ('DAR','DELIVERY APPOINTMENT REQUESTED',2),('HAW','HELD AT WAREHOUSE',2),('DAS','DELIVERY APPOINTMENT SECURED',2)),
e AS (
  SELECT CASE WHEN u <> '' THEN u ELSE event_id END AS id, * FROM c
  WHERE st IN (SELECT code FROM codes) AND et <> '1900-01-01 00:00:00.000' AND ps = 'Not Processed'
  QUALIFY row_number() OVER (PARTITION BY CASE WHEN u <> '' THEN u ELSE event_id END ORDER BY seq_nbr DESC) = 1),
s AS (SELECT * FROM shippers QUALIFY row_number() OVER (PARTITION BY order_no
        ORDER BY ship_name NULLS LAST, ship_city NULLS LAST, ship_state NULLS LAST, ship_zip NULLS LAST) = 1),
k AS (SELECT * FROM consignees QUALIFY row_number() OVER (PARTITION BY order_no
        ORDER BY con_name NULLS LAST, con_city NULLS LAST, con_state NULLS LAST, con_zip NULLS LAST) = 1),
ent AS (SELECT house_bill, string_agg(customer_id, ',' ORDER BY customer_id) AS ids FROM entitlements GROUP BY house_bill),
j AS (
  SELECT e.id, e.o, h.order_no IS NOT NULL AS has_h, s.order_no IS NOT NULL AS has_s, k.order_no IS NOT NULL AS has_k,
         ent.house_bill IS NOT NULL AS has_e, ent.ids,
         [e.id, coalesce(h.house_bill, ''), coalesce(s.ship_name, ''), e.st, e.et,
          CASE WHEN h.eta_datetime = '1900-01-01 00:00:00.000' THEN 'NA' ELSE coalesce(h.eta_datetime, '') END,
          'NA', codes.descr, 'dell',
          coalesce(s.ship_city, ''), coalesce(s.ship_state, ''), coalesce(s.ship_zip, ''), coalesce(s.ship_country, ''),
          coalesce(k.con_city, ''), coalesce(k.con_state, ''), coalesce(k.con_zip, ''), coalesce(k.con_country, ''),
          coalesce(CASE WHEN codes.stop = 1 THEN s.ship_city ELSE k.con_city END, ''),
          coalesce(CASE WHEN codes.stop = 1 THEN s.ship_state ELSE k.con_state END, ''),
          coalesce(CASE WHEN codes.stop = 1 THEN s.ship_zip ELSE k.con_zip END, ''),
          coalesce(CASE WHEN codes.stop = 1 THEN s.ship_country ELSE k.con_country END, '')] AS v
  FROM e JOIN codes ON codes.code = e.st
  LEFT JOIN order_headers h ON CAST(h.order_no AS VARCHAR) = e.o
  LEFT JOIN s ON CAST(s.order_no AS VARCHAR) = e.o
  LEFT JOIN k ON CAST(k.order_no AS VARCHAR) = e.o
  LEFT JOIN ent ON ent.house_bill = h.house_bill),
names AS (SELECT ['id','trackingNo','carrier','statusCode','lastUpdateDate','estimatedDeliveryDate','identifier',
                  'statusDescription','retailerMoniker','originCity','originState','originZip','originCountryCode',
                  'destCity','destState','destZip','destCountryCode','eventCity','eventState','eventZip',
                  'eventCountryCode'] AS n),
x AS (
  SELECT j.*, list_sort(list_concat(
           list_filter(['header', 'shipper', 'consignee', 'entitlement'],
                       lambda w, i: NOT [has_h, has_s, has_k, has_e][i]),
           list_filter(names.n, lambda w, i: v[i] = ''))) AS errors
  FROM j, names)
SELECT id, o AS order_no, v[2] AS tracking_no, coalesce(ids, '') AS customer_ids,
       CASE WHEN len(errors) = 0 THEN 'Pending' ELSE 'Error' END AS delivery_status, errors,
       '{' || array_to_string(list_transform(list_zip((SELECT n FROM names), v),
              lambda p: to_json(p[1]) || ':' || to_json(p[2])), ',') || '}' AS payload
FROM x
)
SELECT c.event_id, json_extract_string(c.new_image, '$.ProcessState.S') AS source_state,
       CASE WHEN el.lid IS NOT NULL AND l.delivery_status = 'Pending' THEN 'Processed'
            WHEN el.lid IS NOT NULL AND l.delivery_status = 'Error' THEN 'Pending'
            ELSE json_extract_string(c.new_image, '$.ProcessState.S') END AS final_state,
       el.lid AS ledger_id
FROM (SELECT * FROM milestone_changes QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq_nbr) = 1) c
LEFT JOIN (
  SELECT event_id,
         CASE WHEN coalesce(json_extract_string(new_image, '$.UUid.S'), '') <> ''
              THEN json_extract_string(new_image, '$.UUid.S') ELSE event_id END AS lid
  FROM milestone_changes
  WHERE coalesce(json_extract_string(new_image, '$.FK_OrderStatusId.S'), '') IN
        ('APU','SER','COB','AAG','REF','APL','WEB','AAO','AAD','SOS','SDE','DGW','TTC','NEW','SRS','TPC','PUP',
         'OFD','CAN','OSD','RCS','ADL','LOD','DEL','ED','APD','DAR','HAW','DAS')
    AND coalesce(json_extract_string(new_image, '$.EventDateTime.S'), '') <> '1900-01-01 00:00:00.000'
    AND coalesce(json_extract_string(new_image, '$.ProcessState.S'), '') = 'Not Processed'
  GROUP BY ALL) el ON el.event_id = c.event_id
LEFT JOIN ledger l ON l.id = el.lid
