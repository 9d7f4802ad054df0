-- One row per feed file: topic and kind from its name, and its row counts.
SELECT file_path,
       CASE WHEN regexp_matches(file_path, '/prod-[^/]*?-diff\.csv000[^/]*$')
            THEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) END AS topic,
       kind,
       CASE kind WHEN 'shipment-info' THEN 'ShipmentUpdates' WHEN 'customer-invoices' THEN 'CustomerInvoices'
                 WHEN 'shipment-milestone' THEN 'Milestone' END AS event_type,
       count(*) AS rows, count(*) FILTER (WHERE record_type = 'NEW') AS new_rows,
       count(*) FILTER (WHERE record_type = 'OLD') AS old_rows
FROM (SELECT *, CASE WHEN regexp_matches(file_path, '/prod-[^/]*?-diff\.csv000[^/]*$') THEN CASE WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%shipment-info%' THEN 'shipment-info' WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%customer-invoices%' THEN 'customer-invoices' WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%shipment-milestone%' THEN 'shipment-milestone' END END AS kind FROM feed_rows)
GROUP BY file_path, kind
