-- Signed FULL and diff-history DIFF messages of milestone files for subscribers of Milestone.
WITH r AS (SELECT file_path, line_no AS pos, coalesce(id, 'NA') AS id, coalesce(file_nbr, 'NA') AS file_nbr, coalesce(bill_to_nbr, 'NA') AS bill_to_nbr, coalesce(source_system, 'NA') AS source_system, coalesce(record_type, 'NA') AS record_type, coalesce(event_date, 'NA') AS event_date, coalesce(order_status, 'NA') AS order_status, coalesce(house_bill, 'NA') AS house_bill, coalesce(shipper_name, 'NA') AS shipper_name, coalesce(consignee_name, 'NA') AS consignee_name, coalesce(origin_city, 'NA') AS origin_city, coalesce(dest_city, 'NA') AS dest_city, coalesce(pieces, 'NA') AS pieces, coalesce(weight_lb, 'NA') AS weight_lb, coalesce(service_level, 'NA') AS service_level, coalesce(remarks, 'NA') AS remarks FROM (SELECT *, CASE WHEN regexp_matches(file_path, '/prod-[^/]*?-diff\.csv000[^/]*$') THEN CASE WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%shipment-info%' THEN 'shipment-info' WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%customer-invoices%' THEN 'customer-invoices' WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%shipment-milestone%' THEN 'shipment-milestone' END END AS kind FROM feed_rows)
           WHERE kind = 'shipment-milestone' AND length(bill_to_nbr) > 0 AND source_system IS DISTINCT FROM 'EE'
             AND record_type IN ('OLD', 'NEW')),
x AS (SELECT status_cd, x12_cd, x12_event_desc FROM x12_codes
      QUALIFY row_number() OVER (PARTITION BY status_cd ORDER BY x12_cd NULLS LAST, x12_event_desc NULLS LAST) = 1),
cm AS (SELECT cust_nbr, source_system, min(id) AS cid FROM customer_map
       WHERE cust_nbr IS NOT NULL AND source_system IS NOT NULL GROUP BY ALL),
t AS (SELECT r.*, x.status_cd IS NOT NULL AS matched, x.x12_cd, x.x12_event_desc, cm.cid AS customer_id,
             CASE WHEN regexp_full_match(r.event_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{3})?') THEN try_strptime(r.event_date, ['%Y-%m-%d %H:%M:%S.%g', '%Y-%m-%d %H:%M:%S']) END AS ts
      FROM r LEFT JOIN x ON x.status_cd = r.order_status
      JOIN cm ON cm.cust_nbr = r.bill_to_nbr AND cm.source_system = r.source_system),
o AS (SELECT * FROM t WHERE record_type = 'OLD'
      QUALIFY row_number() OVER (PARTITION BY file_path, file_nbr ORDER BY ts DESC NULLS LAST, pos DESC) = 1),
n AS (SELECT *, row_number() OVER (PARTITION BY file_path, file_nbr ORDER BY ts ASC NULLS FIRST, pos) AS step,
             count(*) OVER (PARTITION BY file_path, file_nbr) AS steps FROM t WHERE record_type = 'NEW'),
fulls AS (SELECT n.file_path, 'FULL' AS message_kind, n.id, n.file_nbr, n.customer_id,
                 CASE WHEN n.matched THEN to_json({'id': n.id, 'file_nbr': n.file_nbr, 'bill_to_nbr': n.bill_to_nbr, 'source_system': n.source_system, 'record_type': n.record_type, 'event_date': n.event_date, 'order_status': n.order_status, 'house_bill': n.house_bill, 'shipper_name': n.shipper_name, 'consignee_name': n.consignee_name, 'origin_city': n.origin_city, 'dest_city': n.dest_city, 'pieces': n.pieces, 'weight_lb': n.weight_lb, 'service_level': n.service_level, 'remarks': n.remarks, 'x12_cd': n.x12_cd, 'x12_event_desc': n.x12_event_desc, 'customer_id': n.customer_id, 'SNS_FLAG': 'FULL', 'published': false}) ELSE to_json({'id': n.id, 'file_nbr': n.file_nbr, 'bill_to_nbr': n.bill_to_nbr, 'source_system': n.source_system, 'record_type': n.record_type, 'event_date': n.event_date, 'order_status': n.order_status, 'house_bill': n.house_bill, 'shipper_name': n.shipper_name, 'consignee_name': n.consignee_name, 'origin_city': n.origin_city, 'dest_city': n.dest_city, 'pieces': n.pieces, 'weight_lb': n.weight_lb, 'service_level': n.service_level, 'remarks': n.remarks, 'customer_id': n.customer_id, 'SNS_FLAG': 'FULL', 'published': false}) END AS body FROM n),
w AS (SELECT n.*, CASE WHEN n.step = 1 THEN o.id ELSE p.id END AS o_id, CASE WHEN n.step = 1 THEN o.file_nbr ELSE p.file_nbr END AS o_file_nbr, CASE WHEN n.step = 1 THEN o.bill_to_nbr ELSE p.bill_to_nbr END AS o_bill_to_nbr, CASE WHEN n.step = 1 THEN o.source_system ELSE p.source_system END AS o_source_system, CASE WHEN n.step = 1 THEN o.record_type ELSE p.record_type END AS o_record_type, CASE WHEN n.step = 1 THEN o.event_date ELSE p.event_date END AS o_event_date, CASE WHEN n.step = 1 THEN o.order_status ELSE p.order_status END AS o_order_status, CASE WHEN n.step = 1 THEN o.house_bill ELSE p.house_bill END AS o_house_bill, CASE WHEN n.step = 1 THEN o.shipper_name ELSE p.shipper_name END AS o_shipper_name, CASE WHEN n.step = 1 THEN o.consignee_name ELSE p.consignee_name END AS o_consignee_name, CASE WHEN n.step = 1 THEN o.origin_city ELSE p.origin_city END AS o_origin_city, CASE WHEN n.step = 1 THEN o.dest_city ELSE p.dest_city END AS o_dest_city, CASE WHEN n.step = 1 THEN o.pieces ELSE p.pieces END AS o_pieces, CASE WHEN n.step = 1 THEN o.weight_lb ELSE p.weight_lb END AS o_weight_lb, CASE WHEN n.step = 1 THEN o.service_level ELSE p.service_level END AS o_service_level, CASE WHEN n.step = 1 THEN o.remarks ELSE p.remarks END AS o_remarks, CASE WHEN n.step = 1 THEN o.x12_cd ELSE p.x12_cd END AS o_x12_cd, CASE WHEN n.step = 1 THEN o.x12_event_desc ELSE p.x12_event_desc END AS o_x12_event_desc, CASE WHEN n.step = 1 THEN o.customer_id ELSE p.customer_id END AS o_customer_id
      FROM n JOIN o ON o.file_path = n.file_path AND o.file_nbr = n.file_nbr
      LEFT JOIN n p ON p.file_path = n.file_path AND p.file_nbr = n.file_nbr AND p.step = n.step - 1),
e AS (SELECT w.*, '{' || array_to_string(list_transform(
         list_filter([{'f': 'id', 'o': w.o_id, 'n': w.id}, {'f': 'file_nbr', 'o': w.o_file_nbr, 'n': w.file_nbr}, {'f': 'bill_to_nbr', 'o': w.o_bill_to_nbr, 'n': w.bill_to_nbr}, {'f': 'source_system', 'o': w.o_source_system, 'n': w.source_system}, {'f': 'record_type', 'o': w.o_record_type, 'n': w.record_type}, {'f': 'event_date', 'o': w.o_event_date, 'n': w.event_date}, {'f': 'order_status', 'o': w.o_order_status, 'n': w.order_status}, {'f': 'house_bill', 'o': w.o_house_bill, 'n': w.house_bill}, {'f': 'shipper_name', 'o': w.o_shipper_name, 'n': w.shipper_name}, {'f': 'consignee_name', 'o': w.o_consignee_name, 'n': w.consignee_name}, {'f': 'origin_city', 'o': w.o_origin_city, 'n': w.origin_city}, {'f': 'dest_city', 'o': w.o_dest_city, 'n': w.dest_city}, {'f': 'pieces', 'o': w.o_pieces, 'n': w.pieces}, {'f': 'weight_lb', 'o': w.o_weight_lb, 'n': w.weight_lb}, {'f': 'service_level', 'o': w.o_service_level, 'n': w.service_level}, {'f': 'remarks', 'o': w.o_remarks, 'n': w.remarks}, {'f': 'x12_cd', 'o': w.o_x12_cd, 'n': w.x12_cd}, {'f': 'x12_event_desc', 'o': w.o_x12_event_desc, 'n': w.x12_event_desc}, {'f': 'customer_id', 'o': w.o_customer_id, 'n': w.customer_id}], lambda x: x.n IS NOT NULL AND x.o IS DISTINCT FROM x.n),
         lambda x: to_json(x.f) || ':' || CASE WHEN x.o IS NULL THEN '{"new":' || to_json(x.n) || '}'
                                           ELSE '{"old":' || to_json(x.o) || ',"new":' || to_json(x.n) || '}' END), ',')
         || '}' AS step_json FROM w),
diffs AS (
  SELECT e.file_path, 'DIFF' AS message_kind, last.id, e.file_nbr, last.customer_id,
         '{"id":' || to_json(any_value(last.id)) || ',"file_nbr":' || to_json(e.file_nbr) || ',"customer_id":'
         || to_json(any_value(last.customer_id)) || ',"changes":[' || string_agg(step_json, ',' ORDER BY e.step)
         || '],"SNS_FLAG":"DIFF","published":false}' AS body
  FROM e JOIN n last ON last.file_path = e.file_path AND last.file_nbr = e.file_nbr AND last.step = last.steps
  GROUP BY e.file_path, e.file_nbr, last.id, last.customer_id),
msgs AS (SELECT * FROM fulls UNION ALL SELECT * FROM diffs),
sec AS (SELECT customer_id, min(shared_secret) AS secret FROM subscriptions
        WHERE event_type = 'Milestone' AND shared_secret IS NOT NULL GROUP BY customer_id),
kb AS (SELECT customer_id, CASE WHEN octet_length(encode(secret)) > 64 THEN from_hex(sha256(encode(secret)))
                                ELSE encode(secret) END AS key FROM sec),
pads AS (SELECT customer_id, key || from_hex(repeat('00', 64 - octet_length(key))) AS k64 FROM kb)
SELECT m.file_path, m.message_kind, m.id, m.file_nbr, m.customer_id, m.body,
       sha256(CAST(xor(CAST(k64 AS BIT), CAST(from_hex(repeat('5c', 64)) AS BIT)) AS BLOB)
              || from_hex(sha256(CAST(xor(CAST(k64 AS BIT), CAST(from_hex(repeat('36', 64)) AS BIT)) AS BLOB)
                                 || encode(m.body)))) AS signature
FROM msgs m JOIN pads USING (customer_id)
