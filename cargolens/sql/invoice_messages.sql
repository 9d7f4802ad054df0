-- Signed FULL and last-step DIFF messages of customer-invoices files for subscribers of CustomerInvoices.
WITH r AS (SELECT file_path, line_no AS pos, coalesce(id, 'NA') AS id, coalesce(file_nbr, 'NA') AS file_nbr, coalesce(bill_to_nbr, 'NA') AS bill_to_nbr, coalesce(source_system, 'NA') AS source_system, coalesce(record_type, 'NA') AS record_type, coalesce(event_date, 'NA') AS event_date, coalesce(house_bill, 'NA') AS house_bill, coalesce(invoice_nbr, 'NA') AS invoice_nbr, coalesce(invoice_total, 'NA') AS invoice_total, coalesce(currency, 'NA') AS currency, coalesce(remarks, 'NA') AS remarks FROM (SELECT *, CASE WHEN regexp_matches(file_path, '/prod-[^/]*?-diff\.csv000[^/]*$') THEN CASE WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%shipment-info%' THEN 'shipment-info' WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%customer-invoices%' THEN 'customer-invoices' WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%shipment-milestone%' THEN 'shipment-milestone' END END AS kind FROM feed_rows)
           WHERE kind = 'customer-invoices' AND length(bill_to_nbr) > 0 AND record_type IN ('OLD', 'NEW')),
cm AS (SELECT cust_nbr, source_system, min(id) AS cid FROM customer_map
       WHERE cust_nbr IS NOT NULL AND source_system IS NOT NULL GROUP BY ALL),
a0 AS (SELECT r.*, cm.cid AS customer_id FROM r JOIN cm ON cm.cust_nbr = r.bill_to_nbr AND cm.source_system = r.source_system),
a1 AS (SELECT file_path, record_type, id, min(pos) AS pos, arg_max({'file_nbr': file_nbr, 'bill_to_nbr': bill_to_nbr, 'source_system': source_system, 'event_date': event_date, 'house_bill': house_bill, 'invoice_nbr': invoice_nbr, 'invoice_total': invoice_total, 'currency': currency, 'remarks': remarks, 'customer_id': customer_id}, pos) AS s FROM a0 GROUP BY ALL),
t AS (SELECT file_path, pos, record_type, id, s.file_nbr AS file_nbr, s.bill_to_nbr AS bill_to_nbr, s.source_system AS source_system, s.event_date AS event_date, s.house_bill AS house_bill, s.invoice_nbr AS invoice_nbr, s.invoice_total AS invoice_total, s.currency AS currency, s.remarks AS remarks, s.customer_id AS customer_id, CASE WHEN regexp_full_match(s.event_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{3})?') THEN try_strptime(s.event_date, ['%Y-%m-%d %H:%M:%S.%g', '%Y-%m-%d %H:%M:%S']) END AS ts FROM a1),
o AS (SELECT * FROM t WHERE record_type = 'OLD'
      QUALIFY row_number() OVER (PARTITION BY file_path, file_nbr ORDER BY ts DESC NULLS LAST, pos DESC) = 1),
n AS (SELECT *, row_number() OVER (PARTITION BY file_path, file_nbr ORDER BY ts ASC NULLS FIRST, pos) AS step,
             count(*) OVER (PARTITION BY file_path, file_nbr) AS steps FROM t WHERE record_type = 'NEW'),
fulls AS (SELECT n.file_path, 'FULL' AS message_kind, n.id, n.file_nbr, n.customer_id, to_json({'id': n.id, 'file_nbr': n.file_nbr, 'bill_to_nbr': n.bill_to_nbr, 'source_system': n.source_system, 'record_type': n.record_type, 'event_date': n.event_date, 'house_bill': n.house_bill, 'invoice_nbr': n.invoice_nbr, 'invoice_total': n.invoice_total, 'currency': n.currency, 'remarks': n.remarks, 'customer_id': n.customer_id, 'SNS_FLAG': 'FULL', 'published': false}) AS body FROM n),
w AS (SELECT n.*, coalesce(p.id, o.id) AS o_id, coalesce(p.file_nbr, o.file_nbr) AS o_file_nbr, coalesce(p.bill_to_nbr, o.bill_to_nbr) AS o_bill_to_nbr, coalesce(p.source_system, o.source_system) AS o_source_system, coalesce(p.record_type, o.record_type) AS o_record_type, coalesce(p.event_date, o.event_date) AS o_event_date, coalesce(p.house_bill, o.house_bill) AS o_house_bill, coalesce(p.invoice_nbr, o.invoice_nbr) AS o_invoice_nbr, coalesce(p.invoice_total, o.invoice_total) AS o_invoice_total, coalesce(p.currency, o.currency) AS o_currency, coalesce(p.remarks, o.remarks) AS o_remarks, coalesce(p.customer_id, o.customer_id) AS o_customer_id
      FROM n JOIN o ON o.file_path = n.file_path AND o.file_nbr = n.file_nbr
      LEFT JOIN n p ON p.file_path = n.file_path AND p.file_nbr = n.file_nbr AND p.step = n.step - 1
      WHERE n.step = n.steps),
e AS (SELECT w.*, list_filter([{'f': 'id', 'o': w.o_id, 'n': w.id}, {'f': 'file_nbr', 'o': w.o_file_nbr, 'n': w.file_nbr}, {'f': 'bill_to_nbr', 'o': w.o_bill_to_nbr, 'n': w.bill_to_nbr}, {'f': 'source_system', 'o': w.o_source_system, 'n': w.source_system}, {'f': 'record_type', 'o': w.o_record_type, 'n': w.record_type}, {'f': 'event_date', 'o': w.o_event_date, 'n': w.event_date}, {'f': 'house_bill', 'o': w.o_house_bill, 'n': w.house_bill}, {'f': 'invoice_nbr', 'o': w.o_invoice_nbr, 'n': w.invoice_nbr}, {'f': 'invoice_total', 'o': w.o_invoice_total, 'n': w.invoice_total}, {'f': 'currency', 'o': w.o_currency, 'n': w.currency}, {'f': 'remarks', 'o': w.o_remarks, 'n': w.remarks}, {'f': 'customer_id', 'o': w.o_customer_id, 'n': w.customer_id}], lambda x: x.n IS NOT NULL AND x.o IS DISTINCT FROM x.n) AS ent FROM w),
diffs AS (
  SELECT file_path, 'DIFF' AS message_kind, id, file_nbr, customer_id,
         '{"id":' || to_json(id) || ',"file_nbr":' || to_json(file_nbr) || ',"customer_id":' || to_json(customer_id)
         || ',"changes":{' || array_to_string(list_transform(ent, lambda x: to_json(x.f) || ':' ||
              CASE WHEN x.o IS NULL THEN '{"new":' || to_json(x.n) || '}'
                   ELSE '{"old":' || to_json(x.o) || ',"new":' || to_json(x.n) || '}' END), ',')
         || '},"SNS_FLAG":"DIFF","published":false}' AS body
  FROM e),
msgs AS (SELECT * FROM fulls UNION ALL SELECT * FROM diffs),
sec AS (SELECT customer_id, min(shared_secret) AS secret FROM subscriptions
        WHERE event_type = 'CustomerInvoices' AND shared_secret IS NOT NULL GROUP BY customer_id),
kb AS (SELECT customer_id, CASE WHEN octet_length(encode(secret)) > 64 THEN from_hex(sha256(encode(secret)))
                                ELSE encode(secret) END AS key FROM sec),
pads AS (SELECT customer_id, key || from_hex(repeat('00', 64 - octet_length(key))) AS k64 FROM kb)
SELECT m.file_path, m.message_kind, m.id, m.file_nbr, m.customer_id, m.body,
       sha256(CAST(xor(CAST(k64 AS BIT), CAST(from_hex(repeat('5c', 64)) AS BIT)) AS BLOB)
              || from_hex(sha256(CAST(xor(CAST(k64 AS BIT), CAST(from_hex(repeat('36', 64)) AS BIT)) AS BLOB)
                                 || encode(m.body)))) AS signature
FROM msgs m JOIN pads USING (customer_id)
