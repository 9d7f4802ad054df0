-- Daily digest per customer and event type: FULL and DIFF messages, shipments and changed fields.
WITH cm AS (SELECT cust_nbr, source_system, min(id) AS cid FROM customer_map WHERE cust_nbr IS NOT NULL AND source_system IS NOT NULL GROUP BY ALL),
x AS (SELECT status_cd, x12_cd, x12_event_desc FROM x12_codes QUALIFY row_number() OVER (PARTITION BY status_cd ORDER BY x12_cd NULLS LAST, x12_event_desc NULLS LAST) = 1),
r0 AS (SELECT file_path, line_no AS pos, coalesce(id, 'NA') AS id, coalesce(file_nbr, 'NA') AS file_nbr, coalesce(bill_to_nbr, 'NA') AS bill_to_nbr, coalesce(source_system, 'NA') AS source_system, coalesce(record_type, 'NA') AS record_type, coalesce(event_date, 'NA') AS event_date, coalesce(house_bill, 'NA') AS house_bill, coalesce(shipper_name, 'NA') AS shipper_name, coalesce(consignee_name, 'NA') AS consignee_name, coalesce(origin_city, 'NA') AS origin_city, coalesce(dest_city, 'NA') AS dest_city, coalesce(pieces, 'NA') AS pieces, coalesce(weight_lb, 'NA') AS weight_lb, coalesce(service_level, 'NA') AS service_level, coalesce(eta_date, 'NA') AS eta_date, coalesce(remarks, 'NA') AS remarks FROM (SELECT *, CASE WHEN regexp_matches(file_path, '/prod-[^/]*?-diff\.csv000[^/]*$') THEN CASE WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%shipment-info%' THEN 'shipment-info' WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%customer-invoices%' THEN 'customer-invoices' WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%shipment-milestone%' THEN 'shipment-milestone' END END AS kind FROM feed_rows) WHERE kind = 'shipment-info' AND length(bill_to_nbr) > 0 AND record_type IN ('OLD', 'NEW')),
a00 AS (SELECT r.*, cm.cid AS customer_id FROM r0 r  JOIN cm ON cm.cust_nbr = r.bill_to_nbr AND cm.source_system = r.source_system),
a01 AS (SELECT file_path, record_type, id, min(pos) AS pos, arg_max({'file_nbr': file_nbr, 'bill_to_nbr': bill_to_nbr, 'source_system': source_system, 'event_date': event_date, 'house_bill': house_bill, 'shipper_name': shipper_name, 'consignee_name': consignee_name, 'origin_city': origin_city, 'dest_city': dest_city, 'pieces': pieces, 'weight_lb': weight_lb, 'service_level': service_level, 'eta_date': eta_date, 'remarks': remarks, 'customer_id': customer_id}, pos) AS s FROM a00 GROUP BY ALL),
a02 AS (SELECT file_path, pos, record_type, id, s.file_nbr AS file_nbr, s.bill_to_nbr AS bill_to_nbr, s.source_system AS source_system, s.event_date AS event_date, s.house_bill AS house_bill, s.shipper_name AS shipper_name, s.consignee_name AS consignee_name, s.origin_city AS origin_city, s.dest_city AS dest_city, s.pieces AS pieces, s.weight_lb AS weight_lb, s.service_level AS service_level, s.eta_date AS eta_date, s.remarks AS remarks, s.customer_id AS customer_id FROM a01),
t0 AS (SELECT *, CASE WHEN regexp_full_match(event_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{3})?') THEN try_strptime(event_date, ['%Y-%m-%d %H:%M:%S.%g', '%Y-%m-%d %H:%M:%S']) END AS ts FROM a02),
o0 AS (SELECT * FROM t0 WHERE record_type = 'OLD' QUALIFY row_number() OVER (PARTITION BY file_path, file_nbr ORDER BY ts DESC NULLS LAST, pos DESC) = 1),
n0 AS (SELECT *, row_number() OVER (PARTITION BY file_path, file_nbr ORDER BY ts ASC NULLS FIRST, pos) AS step, count(*) OVER (PARTITION BY file_path, file_nbr) AS steps FROM t0 WHERE record_type = 'NEW'),
s0 AS (SELECT 'shipment-info' AS kind, n.file_path, n.file_nbr, n.step, unnest([{'f': 'id', 'o': o.id, 'n': n.id}, {'f': 'file_nbr', 'o': o.file_nbr, 'n': n.file_nbr}, {'f': 'bill_to_nbr', 'o': o.bill_to_nbr, 'n': n.bill_to_nbr}, {'f': 'source_system', 'o': o.source_system, 'n': n.source_system}, {'f': 'record_type', 'o': o.record_type, 'n': n.record_type}, {'f': 'event_date', 'o': o.event_date, 'n': n.event_date}, {'f': 'house_bill', 'o': o.house_bill, 'n': n.house_bill}, {'f': 'shipper_name', 'o': o.shipper_name, 'n': n.shipper_name}, {'f': 'consignee_name', 'o': o.consignee_name, 'n': n.consignee_name}, {'f': 'origin_city', 'o': o.origin_city, 'n': n.origin_city}, {'f': 'dest_city', 'o': o.dest_city, 'n': n.dest_city}, {'f': 'pieces', 'o': o.pieces, 'n': n.pieces}, {'f': 'weight_lb', 'o': o.weight_lb, 'n': n.weight_lb}, {'f': 'service_level', 'o': o.service_level, 'n': n.service_level}, {'f': 'eta_date', 'o': o.eta_date, 'n': n.eta_date}, {'f': 'remarks', 'o': o.remarks, 'n': n.remarks}, {'f': 'customer_id', 'o': o.customer_id, 'n': n.customer_id}]) AS c FROM n0 n JOIN o0 o ON o.file_path = n.file_path AND o.file_nbr = n.file_nbr WHERE n.step = 1 AND n.step = n.steps UNION ALL SELECT 'shipment-info', n.file_path, n.file_nbr, n.step, unnest([{'f': 'id', 'o': p.id, 'n': n.id}, {'f': 'file_nbr', 'o': p.file_nbr, 'n': n.file_nbr}, {'f': 'bill_to_nbr', 'o': p.bill_to_nbr, 'n': n.bill_to_nbr}, {'f': 'source_system', 'o': p.source_system, 'n': n.source_system}, {'f': 'record_type', 'o': p.record_type, 'n': n.record_type}, {'f': 'event_date', 'o': p.event_date, 'n': n.event_date}, {'f': 'house_bill', 'o': p.house_bill, 'n': n.house_bill}, {'f': 'shipper_name', 'o': p.shipper_name, 'n': n.shipper_name}, {'f': 'consignee_name', 'o': p.consignee_name, 'n': n.consignee_name}, {'f': 'origin_city', 'o': p.origin_city, 'n': n.origin_city}, {'f': 'dest_city', 'o': p.dest_city, 'n': n.dest_city}, {'f': 'pieces', 'o': p.pieces, 'n': n.pieces}, {'f': 'weight_lb', 'o': p.weight_lb, 'n': n.weight_lb}, {'f': 'service_level', 'o': p.service_level, 'n': n.service_level}, {'f': 'eta_date', 'o': p.eta_date, 'n': n.eta_date}, {'f': 'remarks', 'o': p.remarks, 'n': n.remarks}, {'f': 'customer_id', 'o': p.customer_id, 'n': n.customer_id}]) AS c FROM n0 n JOIN n0 p ON p.file_path = n.file_path AND p.file_nbr = n.file_nbr AND p.step = n.step - 1 WHERE EXISTS (SELECT 1 FROM o0 o WHERE o.file_path = n.file_path AND o.file_nbr = n.file_nbr) AND n.step = n.steps),
r1 AS (SELECT file_path, line_no AS pos, coalesce(id, 'NA') AS id, coalesce(file_nbr, 'NA') AS file_nbr, coalesce(bill_to_nbr, 'NA') AS bill_to_nbr, coalesce(source_system, 'NA') AS source_system, coalesce(record_type, 'NA') AS record_type, coalesce(event_date, 'NA') AS event_date, coalesce(house_bill, 'NA') AS house_bill, coalesce(invoice_nbr, 'NA') AS invoice_nbr, coalesce(invoice_total, 'NA') AS invoice_total, coalesce(currency, 'NA') AS currency, coalesce(remarks, 'NA') AS remarks FROM (SELECT *, CASE WHEN regexp_matches(file_path, '/prod-[^/]*?-diff\.csv000[^/]*$') THEN CASE WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%shipment-info%' THEN 'shipment-info' WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%customer-invoices%' THEN 'customer-invoices' WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%shipment-milestone%' THEN 'shipment-milestone' END END AS kind FROM feed_rows) WHERE kind = 'customer-invoices' AND length(bill_to_nbr) > 0 AND record_type IN ('OLD', 'NEW')),
a10 AS (SELECT r.*, cm.cid AS customer_id FROM r1 r  JOIN cm ON cm.cust_nbr = r.bill_to_nbr AND cm.source_system = r.source_system),
a11 AS (SELECT file_path, record_type, id, min(pos) AS pos, arg_max({'file_nbr': file_nbr, 'bill_to_nbr': bill_to_nbr, 'source_system': source_system, 'event_date': event_date, 'house_bill': house_bill, 'invoice_nbr': invoice_nbr, 'invoice_total': invoice_total, 'currency': currency, 'remarks': remarks, 'customer_id': customer_id}, pos) AS s FROM a10 GROUP BY ALL),
a12 AS (SELECT file_path, pos, record_type, id, s.file_nbr AS file_nbr, s.bill_to_nbr AS bill_to_nbr, s.source_system AS source_system, s.event_date AS event_date, s.house_bill AS house_bill, s.invoice_nbr AS invoice_nbr, s.invoice_total AS invoice_total, s.currency AS currency, s.remarks AS remarks, s.customer_id AS customer_id FROM a11),
t1 AS (SELECT *, CASE WHEN regexp_full_match(event_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{3})?') THEN try_strptime(event_date, ['%Y-%m-%d %H:%M:%S.%g', '%Y-%m-%d %H:%M:%S']) END AS ts FROM a12),
o1 AS (SELECT * FROM t1 WHERE record_type = 'OLD' QUALIFY row_number() OVER (PARTITION BY file_path, file_nbr ORDER BY ts DESC NULLS LAST, pos DESC) = 1),
n1 AS (SELECT *, row_number() OVER (PARTITION BY file_path, file_nbr ORDER BY ts ASC NULLS FIRST, pos) AS step, count(*) OVER (PARTITION BY file_path, file_nbr) AS steps FROM t1 WHERE record_type = 'NEW'),
s1 AS (SELECT 'customer-invoices' AS kind, n.file_path, n.file_nbr, n.step, unnest([{'f': 'id', 'o': o.id, 'n': n.id}, {'f': 'file_nbr', 'o': o.file_nbr, 'n': n.file_nbr}, {'f': 'bill_to_nbr', 'o': o.bill_to_nbr, 'n': n.bill_to_nbr}, {'f': 'source_system', 'o': o.source_system, 'n': n.source_system}, {'f': 'record_type', 'o': o.record_type, 'n': n.record_type}, {'f': 'event_date', 'o': o.event_date, 'n': n.event_date}, {'f': 'house_bill', 'o': o.house_bill, 'n': n.house_bill}, {'f': 'invoice_nbr', 'o': o.invoice_nbr, 'n': n.invoice_nbr}, {'f': 'invoice_total', 'o': o.invoice_total, 'n': n.invoice_total}, {'f': 'currency', 'o': o.currency, 'n': n.currency}, {'f': 'remarks', 'o': o.remarks, 'n': n.remarks}, {'f': 'customer_id', 'o': o.customer_id, 'n': n.customer_id}]) AS c FROM n1 n JOIN o1 o ON o.file_path = n.file_path AND o.file_nbr = n.file_nbr WHERE n.step = 1 AND n.step = n.steps UNION ALL SELECT 'customer-invoices', n.file_path, n.file_nbr, n.step, unnest([{'f': 'id', 'o': p.id, 'n': n.id}, {'f': 'file_nbr', 'o': p.file_nbr, 'n': n.file_nbr}, {'f': 'bill_to_nbr', 'o': p.bill_to_nbr, 'n': n.bill_to_nbr}, {'f': 'source_system', 'o': p.source_system, 'n': n.source_system}, {'f': 'record_type', 'o': p.record_type, 'n': n.record_type}, {'f': 'event_date', 'o': p.event_date, 'n': n.event_date}, {'f': 'house_bill', 'o': p.house_bill, 'n': n.house_bill}, {'f': 'invoice_nbr', 'o': p.invoice_nbr, 'n': n.invoice_nbr}, {'f': 'invoice_total', 'o': p.invoice_total, 'n': n.invoice_total}, {'f': 'currency', 'o': p.currency, 'n': n.currency}, {'f': 'remarks', 'o': p.remarks, 'n': n.remarks}, {'f': 'customer_id', 'o': p.customer_id, 'n': n.customer_id}]) AS c FROM n1 n JOIN n1 p ON p.file_path = n.file_path AND p.file_nbr = n.file_nbr AND p.step = n.step - 1 WHERE EXISTS (SELECT 1 FROM o1 o WHERE o.file_path = n.file_path AND o.file_nbr = n.file_nbr) AND n.step = n.steps),
r2 AS (SELECT file_path, line_no AS pos, coalesce(id, 'NA') AS id, coalesce(file_nbr, 'NA') AS file_nbr, coalesce(bill_to_nbr, 'NA') AS bill_to_nbr, coalesce(source_system, 'NA') AS source_system, coalesce(record_type, 'NA') AS record_type, coalesce(event_date, 'NA') AS event_date, coalesce(order_status, 'NA') AS order_status, coalesce(house_bill, 'NA') AS house_bill, coalesce(shipper_name, 'NA') AS shipper_name, coalesce(consignee_name, 'NA') AS consignee_name, coalesce(origin_city, 'NA') AS origin_city, coalesce(dest_city, 'NA') AS dest_city, coalesce(pieces, 'NA') AS pieces, coalesce(weight_lb, 'NA') AS weight_lb, coalesce(service_level, 'NA') AS service_level, coalesce(remarks, 'NA') AS remarks FROM (SELECT *, CASE WHEN regexp_matches(file_path, '/prod-[^/]*?-diff\.csv000[^/]*$') THEN CASE WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%shipment-info%' THEN 'shipment-info' WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%customer-invoices%' THEN 'customer-invoices' WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%shipment-milestone%' THEN 'shipment-milestone' END END AS kind FROM feed_rows) WHERE kind = 'shipment-milestone' AND length(bill_to_nbr) > 0 AND record_type IN ('OLD', 'NEW') AND source_system IS DISTINCT FROM 'EE'),
a20 AS (SELECT r.*, x.x12_cd, x.x12_event_desc, cm.cid AS customer_id FROM r2 r LEFT JOIN x ON x.status_cd = r.order_status JOIN cm ON cm.cust_nbr = r.bill_to_nbr AND cm.source_system = r.source_system),
a21 AS (SELECT * FROM a20),
t2 AS (SELECT *, CASE WHEN regexp_full_match(event_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{3})?') THEN try_strptime(event_date, ['%Y-%m-%d %H:%M:%S.%g', '%Y-%m-%d %H:%M:%S']) END AS ts FROM a21),
o2 AS (SELECT * FROM t2 WHERE record_type = 'OLD' QUALIFY row_number() OVER (PARTITION BY file_path, file_nbr ORDER BY ts DESC NULLS LAST, pos DESC) = 1),
n2 AS (SELECT *, row_number() OVER (PARTITION BY file_path, file_nbr ORDER BY ts ASC NULLS FIRST, pos) AS step, count(*) OVER (PARTITION BY file_path, file_nbr) AS steps FROM t2 WHERE record_type = 'NEW'),
s2 AS (SELECT 'shipment-milestone' AS kind, n.file_path, n.file_nbr, n.step, unnest([{'f': 'id', 'o': o.id, 'n': n.id}, {'f': 'file_nbr', 'o': o.file_nbr, 'n': n.file_nbr}, {'f': 'bill_to_nbr', 'o': o.bill_to_nbr, 'n': n.bill_to_nbr}, {'f': 'source_system', 'o': o.source_system, 'n': n.source_system}, {'f': 'record_type', 'o': o.record_type, 'n': n.record_type}, {'f': 'event_date', 'o': o.event_date, 'n': n.event_date}, {'f': 'order_status', 'o': o.order_status, 'n': n.order_status}, {'f': 'house_bill', 'o': o.house_bill, 'n': n.house_bill}, {'f': 'shipper_name', 'o': o.shipper_name, 'n': n.shipper_name}, {'f': 'consignee_name', 'o': o.consignee_name, 'n': n.consignee_name}, {'f': 'origin_city', 'o': o.origin_city, 'n': n.origin_city}, {'f': 'dest_city', 'o': o.dest_city, 'n': n.dest_city}, {'f': 'pieces', 'o': o.pieces, 'n': n.pieces}, {'f': 'weight_lb', 'o': o.weight_lb, 'n': n.weight_lb}, {'f': 'service_level', 'o': o.service_level, 'n': n.service_level}, {'f': 'remarks', 'o': o.remarks, 'n': n.remarks}, {'f': 'x12_cd', 'o': o.x12_cd, 'n': n.x12_cd}, {'f': 'x12_event_desc', 'o': o.x12_event_desc, 'n': n.x12_event_desc}, {'f': 'customer_id', 'o': o.customer_id, 'n': n.customer_id}]) AS c FROM n2 n JOIN o2 o ON o.file_path = n.file_path AND o.file_nbr = n.file_nbr WHERE n.step = 1 UNION ALL SELECT 'shipment-milestone', n.file_path, n.file_nbr, n.step, unnest([{'f': 'id', 'o': p.id, 'n': n.id}, {'f': 'file_nbr', 'o': p.file_nbr, 'n': n.file_nbr}, {'f': 'bill_to_nbr', 'o': p.bill_to_nbr, 'n': n.bill_to_nbr}, {'f': 'source_system', 'o': p.source_system, 'n': n.source_system}, {'f': 'record_type', 'o': p.record_type, 'n': n.record_type}, {'f': 'event_date', 'o': p.event_date, 'n': n.event_date}, {'f': 'order_status', 'o': p.order_status, 'n': n.order_status}, {'f': 'house_bill', 'o': p.house_bill, 'n': n.house_bill}, {'f': 'shipper_name', 'o': p.shipper_name, 'n': n.shipper_name}, {'f': 'consignee_name', 'o': p.consignee_name, 'n': n.consignee_name}, {'f': 'origin_city', 'o': p.origin_city, 'n': n.origin_city}, {'f': 'dest_city', 'o': p.dest_city, 'n': n.dest_city}, {'f': 'pieces', 'o': p.pieces, 'n': n.pieces}, {'f': 'weight_lb', 'o': p.weight_lb, 'n': n.weight_lb}, {'f': 'service_level', 'o': p.service_level, 'n': n.service_level}, {'f': 'remarks', 'o': p.remarks, 'n': n.remarks}, {'f': 'x12_cd', 'o': p.x12_cd, 'n': n.x12_cd}, {'f': 'x12_event_desc', 'o': p.x12_event_desc, 'n': n.x12_event_desc}, {'f': 'customer_id', 'o': p.customer_id, 'n': n.customer_id}]) AS c FROM n2 n JOIN n2 p ON p.file_path = n.file_path AND p.file_nbr = n.file_nbr AND p.step = n.step - 1 WHERE EXISTS (SELECT 1 FROM o2 o WHERE o.file_path = n.file_path AND o.file_nbr = n.file_nbr)),
cells AS (SELECT * FROM s0 UNION ALL SELECT * FROM s1 UNION ALL SELECT * FROM s2),
steps AS (SELECT kind, count(*) AS n FROM (SELECT DISTINCT kind, file_path, file_nbr, step FROM cells) GROUP BY kind),
subs AS (SELECT DISTINCT customer_id, event_type FROM subscriptions WHERE shared_secret IS NOT NULL),
m AS (
  SELECT k, file_path, file_nbr, customer_id, 'FULL' AS mk, 0 AS changed FROM (SELECT 'shipment-info' AS k, file_path, file_nbr, customer_id FROM n0  UNION ALL SELECT 'customer-invoices' AS k, file_path, file_nbr, customer_id FROM n1  UNION ALL SELECT 'shipment-milestone' AS k, file_path, file_nbr, customer_id FROM n2 )
  UNION ALL
  SELECT k, file_path, file_nbr, customer_id, 'DIFF', changed FROM (SELECT 'shipment-info' AS k, n.file_path, n.file_nbr, n.customer_id, (SELECT count(*) FROM s0 s WHERE s.file_path = n.file_path AND s.file_nbr = n.file_nbr AND s.c.n IS NOT NULL AND s.c.o IS DISTINCT FROM s.c.n) AS changed FROM n0 n WHERE n.step = n.steps AND EXISTS (SELECT 1 FROM o0 o WHERE o.file_path = n.file_path AND o.file_nbr = n.file_nbr) UNION ALL SELECT 'customer-invoices' AS k, n.file_path, n.file_nbr, n.customer_id, (SELECT count(*) FROM s1 s WHERE s.file_path = n.file_path AND s.file_nbr = n.file_nbr AND s.c.n IS NOT NULL AND s.c.o IS DISTINCT FROM s.c.n) AS changed FROM n1 n WHERE n.step = n.steps AND EXISTS (SELECT 1 FROM o1 o WHERE o.file_path = n.file_path AND o.file_nbr = n.file_nbr) UNION ALL SELECT 'shipment-milestone' AS k, n.file_path, n.file_nbr, n.customer_id, (SELECT count(*) FROM s2 s WHERE s.file_path = n.file_path AND s.file_nbr = n.file_nbr AND s.c.n IS NOT NULL AND s.c.o IS DISTINCT FROM s.c.n) AS changed FROM n2 n WHERE n.step = n.steps AND EXISTS (SELECT 1 FROM o2 o WHERE o.file_path = n.file_path AND o.file_nbr = n.file_nbr))),
ms AS (SELECT m.*, CASE k WHEN 'shipment-info' THEN 'ShipmentUpdates' WHEN 'customer-invoices' THEN 'CustomerInvoices' ELSE 'Milestone' END AS event_type,
              CAST(strptime(regexp_extract(file_path, '-(\d{8})T\d{4}-[^/]*$', 1), '%Y%m%d') AS DATE) AS day
       FROM m)
SELECT ms.customer_id, day, ms.event_type, count(*) FILTER (WHERE mk = 'FULL') AS full,
       count(*) FILTER (WHERE mk = 'DIFF') AS diff, count(DISTINCT file_nbr) AS shipments,
       CAST(coalesce(sum(changed) FILTER (WHERE mk = 'DIFF'), 0) AS BIGINT) AS changed_fields
FROM ms JOIN subs ON subs.customer_id = ms.customer_id AND subs.event_type = ms.event_type
GROUP BY ms.customer_id, day, ms.event_type
