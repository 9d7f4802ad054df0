-- Per event type and preference: subscribers and the messages they would receive on that topic.
WITH r AS (
  SELECT file_path, line_no, kind, coalesce(id, 'NA') AS id, coalesce(file_nbr, 'NA') AS file_nbr,
         bill_to_nbr, coalesce(source_system, 'NA') AS source_system, record_type, coalesce(event_date, 'NA') AS event_date
  FROM (SELECT *, CASE WHEN regexp_matches(file_path, '/prod-[^/]*?-diff\.csv000[^/]*$') THEN CASE WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%shipment-info%' THEN 'shipment-info' WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%customer-invoices%' THEN 'customer-invoices' WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%shipment-milestone%' THEN 'shipment-milestone' END END AS kind FROM feed_rows)
  WHERE kind IS NOT NULL AND length(bill_to_nbr) > 0 AND record_type IN ('OLD', 'NEW')
    AND NOT (kind = 'shipment-milestone' AND source_system IS NOT DISTINCT FROM 'EE')),
cm AS (SELECT cust_nbr, source_system, min(id) AS cid FROM customer_map
       WHERE cust_nbr IS NOT NULL AND source_system IS NOT NULL GROUP BY ALL),
a AS (SELECT r.*, cm.cid AS customer_id FROM r JOIN cm ON cm.cust_nbr = r.bill_to_nbr AND cm.source_system = r.source_system),
-- shipments and invoices: rows sharing an id in a file and record type keep the last values at the first position
c AS (
  SELECT file_path, kind, record_type, id,
         min(line_no) AS pos, arg_max(file_nbr, line_no) AS file_nbr, arg_max(customer_id, line_no) AS customer_id,
         arg_max(event_date, line_no) AS event_date
  FROM a WHERE kind <> 'shipment-milestone' GROUP BY ALL
  UNION ALL
  SELECT file_path, kind, record_type, id, line_no, file_nbr, customer_id, event_date FROM a WHERE kind = 'shipment-milestone'),
t AS (SELECT *, CASE WHEN regexp_full_match(event_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{3})?') THEN try_strptime(event_date, ['%Y-%m-%d %H:%M:%S.%g', '%Y-%m-%d %H:%M:%S']) END AS ts,
        CASE kind WHEN 'shipment-info' THEN 'ShipmentUpdates' WHEN 'customer-invoices' THEN 'CustomerInvoices'
                  ELSE 'Milestone' END AS event_type FROM c),
subs AS (SELECT DISTINCT customer_id, event_type FROM subscriptions WHERE shared_secret IS NOT NULL),
full_m AS (SELECT t.customer_id, t.event_type FROM t JOIN subs USING (customer_id, event_type) WHERE record_type = 'NEW'),
g AS (SELECT file_path, file_nbr, event_type,
             count(*) FILTER (WHERE record_type = 'OLD') AS olds,
             count(*) FILTER (WHERE record_type = 'NEW') AS news,
             arg_max(customer_id, (ts IS NOT NULL, ts, pos)) FILTER (WHERE record_type = 'NEW') AS last_customer
      FROM t GROUP BY ALL),
diff_m AS (SELECT g.last_customer AS customer_id, g.event_type FROM g JOIN subs ON subs.customer_id = g.last_customer AND subs.event_type = g.event_type
           WHERE olds > 0 AND news > 0),
ledger AS (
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
),
deliveries AS (
SELECT l.id, c.customer_id, t.full_topic_ref AS topic_ref, s.endpoint, l.payload AS body
FROM ledger l,
     (SELECT DISTINCT l2.id, trim(x.unnest) AS customer_id
      FROM ledger l2, unnest(string_split(l2.customer_ids, ',')) AS x
      WHERE l2.delivery_status = 'Pending' AND trim(x.unnest) <> '') c,
     (SELECT customer_id, min(endpoint) AS endpoint FROM subscriptions
      WHERE event_type = 'ShipmentAndMilestone' AND preference = 'fullPayload' GROUP BY customer_id) s,
     (SELECT full_topic_ref FROM event_types WHERE event_type = 'ShipmentAndMilestone') t
WHERE l.id = c.id AND s.customer_id = c.customer_id
),
prefs AS (SELECT event_type, preference, count(*) AS subscribers FROM subscriptions
          WHERE preference IN ('fullPayload', 'Change') GROUP BY ALL),
who AS (SELECT DISTINCT customer_id, event_type, preference FROM subscriptions WHERE preference IN ('fullPayload', 'Change')),
fulls AS (SELECT f.event_type, count(*) AS n FROM full_m f JOIN who w ON w.customer_id = f.customer_id
          AND w.event_type = f.event_type AND w.preference = 'fullPayload' GROUP BY ALL),
diffs AS (SELECT d.event_type, count(*) AS n FROM diff_m d JOIN who w ON w.customer_id = d.customer_id
          AND w.event_type = d.event_type AND w.preference = 'Change' GROUP BY ALL)
SELECT e.event_type, p.preference, p.subscribers,
       CASE WHEN e.event_type = 'ShipmentAndMilestone' AND p.preference = 'fullPayload' THEN (SELECT count(*) FROM deliveries)
            WHEN p.preference = 'fullPayload' THEN coalesce(fu.n, 0) ELSE 0 END AS full_msgs,
       CASE WHEN p.preference = 'Change' THEN coalesce(di.n, 0) ELSE 0 END AS change_msgs
FROM event_types e JOIN prefs p ON p.event_type = e.event_type
LEFT JOIN fulls fu ON fu.event_type = e.event_type LEFT JOIN diffs di ON di.event_type = e.event_type
