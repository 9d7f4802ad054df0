-- The first OLD row of each shipment in a file against the last NEW row that an earlier file of its kind left behind.
WITH a AS (SELECT file_path, min(notified_at) AS arrived_at FROM file_notices WHERE event_name LIKE 'ObjectCreated:%' AND file_path LIKE '%.csv000' GROUP BY ALL),
r AS (SELECT f.*, coalesce(arrived_at, 'infinity') AS arrived FROM (SELECT *, CASE WHEN regexp_matches(file_path, '/prod-[^/]*?-diff\.csv000[^/]*$') THEN CASE WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%shipment-info%' THEN 'shipment-info' WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%customer-invoices%' THEN 'customer-invoices' WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%shipment-milestone%' THEN 'shipment-milestone' END END AS kind FROM feed_rows) f LEFT JOIN a USING (file_path)
      WHERE kind IS NOT NULL AND file_nbr IS NOT NULL AND record_type IN ('OLD', 'NEW')),
o AS (SELECT * FROM r WHERE record_type = 'OLD' QUALIFY row_number() OVER (PARTITION BY file_path, file_nbr ORDER BY line_no) = 1),
n AS (SELECT * FROM r WHERE record_type = 'NEW' QUALIFY row_number() OVER (PARTITION BY file_path, file_nbr ORDER BY line_no DESC) = 1)
SELECT o.file_path, o.file_nbr, n.file_path, list_filter([
       CASE WHEN o.bill_to_nbr IS DISTINCT FROM n.bill_to_nbr THEN 'bill_to_nbr' END,
       CASE WHEN o.consignee_name IS DISTINCT FROM n.consignee_name THEN 'consignee_name' END,
       CASE WHEN o.currency IS DISTINCT FROM n.currency THEN 'currency' END,
       CASE WHEN o.dest_city IS DISTINCT FROM n.dest_city THEN 'dest_city' END,
       CASE WHEN o.eta_date IS DISTINCT FROM n.eta_date THEN 'eta_date' END,
       CASE WHEN o.house_bill IS DISTINCT FROM n.house_bill THEN 'house_bill' END,
       CASE WHEN o.invoice_nbr IS DISTINCT FROM n.invoice_nbr THEN 'invoice_nbr' END,
       CASE WHEN o.invoice_total IS DISTINCT FROM n.invoice_total THEN 'invoice_total' END,
       CASE WHEN o.order_status IS DISTINCT FROM n.order_status THEN 'order_status' END,
       CASE WHEN o.origin_city IS DISTINCT FROM n.origin_city THEN 'origin_city' END,
       CASE WHEN o.pieces IS DISTINCT FROM n.pieces THEN 'pieces' END,
       CASE WHEN o.remarks IS DISTINCT FROM n.remarks THEN 'remarks' END,
       CASE WHEN o.service_level IS DISTINCT FROM n.service_level THEN 'service_level' END,
       CASE WHEN o.shipper_name IS DISTINCT FROM n.shipper_name THEN 'shipper_name' END,
       CASE WHEN o.source_system IS DISTINCT FROM n.source_system THEN 'source_system' END,
       CASE WHEN o.weight_lb IS DISTINCT FROM n.weight_lb THEN 'weight_lb' END], lambda c: c IS NOT NULL)
FROM o JOIN n ON n.kind = o.kind AND n.file_nbr = o.file_nbr AND (n.arrived, n.file_path) < (o.arrived, o.file_path)
QUALIFY row_number() OVER (PARTITION BY o.file_path, o.file_nbr ORDER BY n.arrived DESC, n.file_path DESC) = 1
