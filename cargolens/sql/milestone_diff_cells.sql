-- Changed fields at every NEW milestone step of every shipment, with the shipment's last customer.
WITH r AS (
  SELECT file_path, line_no AS pos, coalesce(id, 'NA') AS id, coalesce(file_nbr, 'NA') AS file_nbr, coalesce(bill_to_nbr, 'NA') AS bill_to_nbr, coalesce(source_system, 'NA') AS source_system, coalesce(record_type, 'NA') AS record_type, coalesce(event_date, 'NA') AS event_date, coalesce(order_status, 'NA') AS order_status, coalesce(house_bill, 'NA') AS house_bill, coalesce(shipper_name, 'NA') AS shipper_name, coalesce(consignee_name, 'NA') AS consignee_name, coalesce(origin_city, 'NA') AS origin_city, coalesce(dest_city, 'NA') AS dest_city, coalesce(pieces, 'NA') AS pieces, coalesce(weight_lb, 'NA') AS weight_lb, coalesce(service_level, 'NA') AS service_level, coalesce(remarks, 'NA') AS remarks
  FROM (SELECT *, CASE WHEN regexp_matches(file_path, '/prod-[^/]*?-diff\.csv000[^/]*$') THEN CASE WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%shipment-info%' THEN 'shipment-info' WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%customer-invoices%' THEN 'customer-invoices' WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%shipment-milestone%' THEN 'shipment-milestone' END END AS kind FROM feed_rows)
  WHERE kind = 'shipment-milestone' AND length(bill_to_nbr) > 0 AND source_system IS DISTINCT FROM 'EE'
    AND record_type IN ('OLD', 'NEW')),
x AS (SELECT status_cd, x12_cd, x12_event_desc FROM x12_codes
      QUALIFY row_number() OVER (PARTITION BY status_cd ORDER BY x12_cd NULLS LAST, x12_event_desc NULLS LAST) = 1),
cm AS (SELECT cust_nbr, source_system, min(id) AS cid FROM customer_map
       WHERE cust_nbr IS NOT NULL AND source_system IS NOT NULL GROUP BY ALL),
a AS (SELECT r.*, x.x12_cd, x.x12_event_desc, cm.cid AS customer_id, CASE WHEN regexp_full_match(r.event_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{3})?') THEN try_strptime(r.event_date, ['%Y-%m-%d %H:%M:%S.%g', '%Y-%m-%d %H:%M:%S']) END AS ts
      FROM r LEFT JOIN x ON x.status_cd = r.order_status
      JOIN cm ON cm.cust_nbr = r.bill_to_nbr AND cm.source_system = r.source_system),
o AS (SELECT * FROM a WHERE record_type = 'OLD'
      QUALIFY row_number() OVER (PARTITION BY file_path, file_nbr ORDER BY ts DESC NULLS LAST, pos DESC) = 1),
n AS (SELECT *, row_number() OVER (PARTITION BY file_path, file_nbr ORDER BY ts ASC NULLS FIRST, pos) AS step,
             count(*) OVER (PARTITION BY file_path, file_nbr) AS steps
      FROM a WHERE record_type = 'NEW'),
last_c AS (SELECT file_path, file_nbr, customer_id AS last_customer FROM n WHERE step = steps),
cells AS (
  SELECT n.file_path, n.file_nbr, n.step, unnest([{'f': 'id', 'o': o.id, 'n': n.id}, {'f': 'file_nbr', 'o': o.file_nbr, 'n': n.file_nbr}, {'f': 'bill_to_nbr', 'o': o.bill_to_nbr, 'n': n.bill_to_nbr}, {'f': 'source_system', 'o': o.source_system, 'n': n.source_system}, {'f': 'record_type', 'o': o.record_type, 'n': n.record_type}, {'f': 'event_date', 'o': o.event_date, 'n': n.event_date}, {'f': 'order_status', 'o': o.order_status, 'n': n.order_status}, {'f': 'house_bill', 'o': o.house_bill, 'n': n.house_bill}, {'f': 'shipper_name', 'o': o.shipper_name, 'n': n.shipper_name}, {'f': 'consignee_name', 'o': o.consignee_name, 'n': n.consignee_name}, {'f': 'origin_city', 'o': o.origin_city, 'n': n.origin_city}, {'f': 'dest_city', 'o': o.dest_city, 'n': n.dest_city}, {'f': 'pieces', 'o': o.pieces, 'n': n.pieces}, {'f': 'weight_lb', 'o': o.weight_lb, 'n': n.weight_lb}, {'f': 'service_level', 'o': o.service_level, 'n': n.service_level}, {'f': 'remarks', 'o': o.remarks, 'n': n.remarks}, {'f': 'x12_cd', 'o': o.x12_cd, 'n': n.x12_cd}, {'f': 'x12_event_desc', 'o': o.x12_event_desc, 'n': n.x12_event_desc}, {'f': 'customer_id', 'o': o.customer_id, 'n': n.customer_id}]) AS c
  FROM n JOIN o ON o.file_path = n.file_path AND o.file_nbr = n.file_nbr WHERE n.step = 1
  UNION ALL
  SELECT n.file_path, n.file_nbr, n.step, unnest([{'f': 'id', 'o': p.id, 'n': n.id}, {'f': 'file_nbr', 'o': p.file_nbr, 'n': n.file_nbr}, {'f': 'bill_to_nbr', 'o': p.bill_to_nbr, 'n': n.bill_to_nbr}, {'f': 'source_system', 'o': p.source_system, 'n': n.source_system}, {'f': 'record_type', 'o': p.record_type, 'n': n.record_type}, {'f': 'event_date', 'o': p.event_date, 'n': n.event_date}, {'f': 'order_status', 'o': p.order_status, 'n': n.order_status}, {'f': 'house_bill', 'o': p.house_bill, 'n': n.house_bill}, {'f': 'shipper_name', 'o': p.shipper_name, 'n': n.shipper_name}, {'f': 'consignee_name', 'o': p.consignee_name, 'n': n.consignee_name}, {'f': 'origin_city', 'o': p.origin_city, 'n': n.origin_city}, {'f': 'dest_city', 'o': p.dest_city, 'n': n.dest_city}, {'f': 'pieces', 'o': p.pieces, 'n': n.pieces}, {'f': 'weight_lb', 'o': p.weight_lb, 'n': n.weight_lb}, {'f': 'service_level', 'o': p.service_level, 'n': n.service_level}, {'f': 'remarks', 'o': p.remarks, 'n': n.remarks}, {'f': 'x12_cd', 'o': p.x12_cd, 'n': n.x12_cd}, {'f': 'x12_event_desc', 'o': p.x12_event_desc, 'n': n.x12_event_desc}, {'f': 'customer_id', 'o': p.customer_id, 'n': n.customer_id}]) AS c
  FROM n JOIN n p ON p.file_path = n.file_path AND p.file_nbr = n.file_nbr AND p.step = n.step - 1
  WHERE EXISTS (SELECT 1 FROM o WHERE o.file_path = n.file_path AND o.file_nbr = n.file_nbr))
SELECT cells.file_path, cells.file_nbr, last_c.last_customer AS customer_id, CAST(step AS INTEGER) AS step,
       c.f AS field, c.o AS old_value, c.n AS new_value
FROM cells JOIN last_c ON last_c.file_path = cells.file_path AND last_c.file_nbr = cells.file_nbr
WHERE c.n IS NOT NULL AND c.o IS DISTINCT FROM c.n
