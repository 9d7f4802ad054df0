-- SHA-256 of each row's values (null-aware) and how often that content occurs.
WITH f AS (SELECT file_path, line_no, sha256(concat_ws(chr(31),
  CASE WHEN id IS NULL THEN '0' ELSE '1' || id END,
  CASE WHEN file_nbr IS NULL THEN '0' ELSE '1' || file_nbr END,
  CASE WHEN bill_to_nbr IS NULL THEN '0' ELSE '1' || bill_to_nbr END,
  CASE WHEN source_system IS NULL THEN '0' ELSE '1' || source_system END,
  CASE WHEN record_type IS NULL THEN '0' ELSE '1' || record_type END,
  CASE WHEN event_date IS NULL THEN '0' ELSE '1' || event_date END,
  CASE WHEN order_status IS NULL THEN '0' ELSE '1' || order_status END,
  CASE WHEN house_bill IS NULL THEN '0' ELSE '1' || house_bill END,
  CASE WHEN shipper_name IS NULL THEN '0' ELSE '1' || shipper_name END,
  CASE WHEN consignee_name IS NULL THEN '0' ELSE '1' || consignee_name END,
  CASE WHEN origin_city IS NULL THEN '0' ELSE '1' || origin_city END,
  CASE WHEN dest_city IS NULL THEN '0' ELSE '1' || dest_city END,
  CASE WHEN pieces IS NULL THEN '0' ELSE '1' || pieces END,
  CASE WHEN weight_lb IS NULL THEN '0' ELSE '1' || weight_lb END,
  CASE WHEN service_level IS NULL THEN '0' ELSE '1' || service_level END,
  CASE WHEN eta_date IS NULL THEN '0' ELSE '1' || eta_date END,
  CASE WHEN invoice_nbr IS NULL THEN '0' ELSE '1' || invoice_nbr END,
  CASE WHEN invoice_total IS NULL THEN '0' ELSE '1' || invoice_total END,
  CASE WHEN currency IS NULL THEN '0' ELSE '1' || currency END,
  CASE WHEN remarks IS NULL THEN '0' ELSE '1' || remarks END
)) AS fingerprint FROM feed_rows)
SELECT file_path, line_no, fingerprint, count(*) OVER (PARTITION BY fingerprint) AS copies FROM f
