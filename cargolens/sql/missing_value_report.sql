-- Null, empty and blank cells per file kind and feed column.
WITH k AS (SELECT *, CASE WHEN regexp_matches(file_path, '/prod-[^/]*?-diff\.csv000[^/]*$') THEN CASE WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%shipment-info%' THEN 'shipment-info' WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%customer-invoices%' THEN 'customer-invoices' WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%shipment-milestone%' THEN 'shipment-milestone' END END AS kind FROM feed_rows),
u AS (SELECT kind, unnest([{'c': 'id', 'v': id}, {'c': 'file_nbr', 'v': file_nbr}, {'c': 'bill_to_nbr', 'v': bill_to_nbr}, {'c': 'source_system', 'v': source_system}, {'c': 'record_type', 'v': record_type}, {'c': 'event_date', 'v': event_date}, {'c': 'order_status', 'v': order_status}, {'c': 'house_bill', 'v': house_bill}, {'c': 'shipper_name', 'v': shipper_name}, {'c': 'consignee_name', 'v': consignee_name}, {'c': 'origin_city', 'v': origin_city}, {'c': 'dest_city', 'v': dest_city}, {'c': 'pieces', 'v': pieces}, {'c': 'weight_lb', 'v': weight_lb}, {'c': 'service_level', 'v': service_level}, {'c': 'eta_date', 'v': eta_date}, {'c': 'invoice_nbr', 'v': invoice_nbr}, {'c': 'invoice_total', 'v': invoice_total}, {'c': 'currency', 'v': currency}, {'c': 'remarks', 'v': remarks}]) AS x FROM k)
SELECT kind, x.c AS column_name, count(*) AS rows, count(*) FILTER (WHERE x.v IS NULL) AS nulls,
       count(*) FILTER (WHERE x.v = '') AS empties,
       count(*) FILTER (WHERE regexp_full_match(x.v, '[ \t\r\n\f\x0B]+')) AS blanks,
       count(*) FILTER (WHERE x.v IS NOT NULL AND x.v <> '' AND NOT regexp_full_match(x.v, '[ \t\r\n\f\x0B]+')) AS filled
FROM u GROUP BY kind, x.c
