-- Messages by state, and minutes from a file's arrival to their acknowledgement, per customer and day.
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
m AS (
  SELECT file_path, 'FULL' AS message_kind, file_nbr, pos AS line_no, t.customer_id FROM t JOIN subs USING (customer_id, event_type) WHERE record_type = 'NEW'
  UNION ALL
  SELECT file_path, 'DIFF', file_nbr, 0, last_customer FROM (
    SELECT file_path, file_nbr, event_type, count(*) FILTER (WHERE record_type = 'OLD') AS olds,
           arg_max(customer_id, (ts IS NOT NULL, ts, pos)) FILTER (WHERE record_type = 'NEW') AS last_customer FROM t GROUP BY ALL) g
  JOIN subs ON subs.customer_id = g.last_customer AND subs.event_type = g.event_type WHERE olds > 0),
b AS (
  SELECT file_path, message_kind, CASE message_kind WHEN 'FULL' THEN CAST(line_no AS VARCHAR) ELSE file_nbr END AS place, count(*) AS attempts,
         count(*) FILTER (WHERE outcome IS DISTINCT FROM 'accepted') AS failed, min(received_at) FILTER (WHERE outcome = 'accepted') AS acknowledged_at
  FROM broker_receipts GROUP BY ALL),
s AS (
  SELECT m.*, coalesce(attempts, 0) AS attempts, coalesce(failed, 0) AS failed, acknowledged_at,
         CASE WHEN acknowledged_at IS NOT NULL THEN 'Acknowledged' WHEN failed >= 3 THEN 'GivenUp' ELSE 'Unpublished' END AS state
  FROM m LEFT JOIN b ON b.file_path = m.file_path AND b.message_kind = m.message_kind
    AND b.place = CASE m.message_kind WHEN 'FULL' THEN CAST(m.line_no AS VARCHAR) ELSE m.file_nbr END),
n AS (SELECT file_path, min(notified_at) AS arrived_at FROM file_notices WHERE event_name LIKE 'ObjectCreated:%' AND file_path LIKE '%.csv000' GROUP BY ALL)
SELECT customer_id, CAST(arrived_at AS DATE) AS day, count(*) AS messages, count(*) FILTER (WHERE state = 'Acknowledged') AS acknowledged,
       count(*) FILTER (WHERE state = 'Unpublished') AS unpublished, count(*) FILTER (WHERE state = 'GivenUp') AS given_up,
       quantile_cont((epoch_us(acknowledged_at) - epoch_us(arrived_at)) / 6e7, 0.5) AS median_minutes,
       quantile_cont((epoch_us(acknowledged_at) - epoch_us(arrived_at)) / 6e7, 0.95) AS p95_minutes
FROM s LEFT JOIN n USING (file_path) GROUP BY ALL
