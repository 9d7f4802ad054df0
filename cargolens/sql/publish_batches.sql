-- Publishing pages per file: FULL and DIFF message counts for subscribed customers, pages of 20.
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
full_m AS (SELECT t.file_path FROM t JOIN subs USING (customer_id, event_type) WHERE record_type = 'NEW'),
g AS (SELECT file_path, file_nbr, event_type,
             count(*) FILTER (WHERE record_type = 'OLD') AS olds,
             count(*) FILTER (WHERE record_type = 'NEW') AS news,
             arg_max(customer_id, (ts IS NOT NULL, ts, pos)) FILTER (WHERE record_type = 'NEW') AS last_customer
      FROM t GROUP BY ALL),
diff_m AS (SELECT g.file_path FROM g JOIN subs ON subs.customer_id = g.last_customer AND subs.event_type = g.event_type
           WHERE olds > 0 AND news > 0),
counts AS (
  SELECT file_path, count(*) FILTER (WHERE k = 'F') AS full_messages, count(*) FILTER (WHERE k = 'D') AS diff_messages
  FROM (SELECT file_path, 'F' AS k FROM full_m UNION ALL SELECT file_path, 'D' FROM diff_m) GROUP BY file_path)
SELECT file_path, full_messages, diff_messages, CAST(ceil((full_messages + diff_messages) / 20) AS BIGINT) AS pages,
       CAST(full_messages + diff_messages - (ceil((full_messages + diff_messages) / 20) - 1) * 20 AS INTEGER) AS last_page_size,
       CASE WHEN diff_messages > 0 THEN CAST(floor(full_messages / 20) + 1 AS BIGINT) END AS first_diff_page,
       full_messages + diff_messages AS unpublished
FROM counts
