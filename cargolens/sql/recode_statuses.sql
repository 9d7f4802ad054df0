-- Milestone rows with their stop number and weight, clipped to a plausible range.
SELECT file_path, line_no, order_status,
       CASE WHEN order_status IN ('APU','SER','COB','REF','APL','WEB','SOS','SDE','DGW','TTC','NEW','SRS','TPC','PUP','CAN','OSD','RCS','LOD') THEN 1
            WHEN order_status IN ('AAG','AAO','AAD','OFD','ADL','DEL','ED','APD','DAR','HAW','DAS') THEN 2 END AS stop,
       w AS weight, CASE WHEN w IS NOT NULL THEN least(greatest(w, 1.0), 20000.0) END AS weight_clipped
FROM (SELECT *, CASE WHEN regexp_matches(file_path, '/prod-[^/]*?-diff\.csv000[^/]*$') THEN CASE WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%shipment-info%' THEN 'shipment-info' WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%customer-invoices%' THEN 'customer-invoices' WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%shipment-milestone%' THEN 'shipment-milestone' END END AS kind, TRY_CAST(CASE WHEN regexp_full_match(replace(weight_lb, ',', ''), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN trim(replace(weight_lb, ',', '')) END AS DOUBLE) AS w FROM feed_rows) WHERE kind = 'shipment-milestone'
