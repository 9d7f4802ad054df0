-- Last NEW row of each shipment completed from its last OLD row.
WITH r AS (SELECT * FROM (SELECT *, CASE WHEN regexp_matches(file_path, '/prod-[^/]*?-diff\.csv000[^/]*$') THEN CASE WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%shipment-info%' THEN 'shipment-info' WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%customer-invoices%' THEN 'customer-invoices' WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%shipment-milestone%' THEN 'shipment-milestone' END END AS kind FROM feed_rows) WHERE kind = 'shipment-info' AND file_nbr IS NOT NULL),
n AS (SELECT * FROM r WHERE record_type = 'NEW' QUALIFY row_number() OVER (PARTITION BY file_nbr ORDER BY file_path DESC, line_no DESC) = 1),
o AS (SELECT * FROM r WHERE record_type = 'OLD' QUALIFY row_number() OVER (PARTITION BY file_nbr ORDER BY file_path DESC, line_no DESC) = 1)
SELECT n.file_nbr,
  CASE WHEN n.bill_to_nbr IS NULL OR n.bill_to_nbr = '' THEN o.bill_to_nbr ELSE n.bill_to_nbr END AS bill_to_nbr,
  CASE WHEN n.shipper_name IS NULL OR n.shipper_name = '' THEN o.shipper_name ELSE n.shipper_name END AS shipper_name,
  CASE WHEN n.consignee_name IS NULL OR n.consignee_name = '' THEN o.consignee_name ELSE n.consignee_name END AS consignee_name,
  CASE WHEN n.origin_city IS NULL OR n.origin_city = '' THEN o.origin_city ELSE n.origin_city END AS origin_city,
  CASE WHEN n.dest_city IS NULL OR n.dest_city = '' THEN o.dest_city ELSE n.dest_city END AS dest_city,
  CASE WHEN n.pieces IS NULL OR n.pieces = '' THEN o.pieces ELSE n.pieces END AS pieces,
  CASE WHEN n.weight_lb IS NULL OR n.weight_lb = '' THEN o.weight_lb ELSE n.weight_lb END AS weight_lb,
  CASE WHEN n.service_level IS NULL OR n.service_level = '' THEN o.service_level ELSE n.service_level END AS service_level,
  CASE WHEN n.eta_date IS NULL OR n.eta_date = '' THEN o.eta_date ELSE n.eta_date END AS eta_date,
  CAST(((n.bill_to_nbr IS NULL OR n.bill_to_nbr = '') AND o.bill_to_nbr IS DISTINCT FROM n.bill_to_nbr)::INT + ((n.shipper_name IS NULL OR n.shipper_name = '') AND o.shipper_name IS DISTINCT FROM n.shipper_name)::INT + ((n.consignee_name IS NULL OR n.consignee_name = '') AND o.consignee_name IS DISTINCT FROM n.consignee_name)::INT + ((n.origin_city IS NULL OR n.origin_city = '') AND o.origin_city IS DISTINCT FROM n.origin_city)::INT + ((n.dest_city IS NULL OR n.dest_city = '') AND o.dest_city IS DISTINCT FROM n.dest_city)::INT + ((n.pieces IS NULL OR n.pieces = '') AND o.pieces IS DISTINCT FROM n.pieces)::INT + ((n.weight_lb IS NULL OR n.weight_lb = '') AND o.weight_lb IS DISTINCT FROM n.weight_lb)::INT + ((n.service_level IS NULL OR n.service_level = '') AND o.service_level IS DISTINCT FROM n.service_level)::INT + ((n.eta_date IS NULL OR n.eta_date = '') AND o.eta_date IS DISTINCT FROM n.eta_date)::INT +  0 AS INTEGER) AS filled_fields
FROM n LEFT JOIN o USING (file_nbr)
