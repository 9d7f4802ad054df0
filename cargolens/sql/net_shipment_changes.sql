-- Per file and shipment: last OLD row against last NEW row, differing cells only.
WITH r AS (SELECT * FROM (SELECT *, CASE WHEN regexp_matches(file_path, '/prod-[^/]*?-diff\.csv000[^/]*$') THEN CASE WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%shipment-info%' THEN 'shipment-info' WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%customer-invoices%' THEN 'customer-invoices' WHEN regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%shipment-milestone%' THEN 'shipment-milestone' END END AS kind FROM feed_rows) WHERE kind = 'shipment-info'),
o AS (SELECT * FROM r WHERE record_type = 'OLD' QUALIFY row_number() OVER (PARTITION BY file_path, file_nbr ORDER BY line_no DESC) = 1),
n AS (SELECT * FROM r WHERE record_type = 'NEW' QUALIFY row_number() OVER (PARTITION BY file_path, file_nbr ORDER BY line_no DESC) = 1),
j AS (SELECT o.file_path, o.file_nbr,
        [{'c': 'bill_to_nbr', 's': o.bill_to_nbr, 'o': n.bill_to_nbr}, {'c': 'source_system', 's': o.source_system, 'o': n.source_system},
         {'c': 'shipper_name', 's': o.shipper_name, 'o': n.shipper_name}, {'c': 'consignee_name', 's': o.consignee_name, 'o': n.consignee_name},
         {'c': 'origin_city', 's': o.origin_city, 'o': n.origin_city}, {'c': 'dest_city', 's': o.dest_city, 'o': n.dest_city},
         {'c': 'pieces', 's': o.pieces, 'o': n.pieces}, {'c': 'weight_lb', 's': o.weight_lb, 'o': n.weight_lb},
         {'c': 'service_level', 's': o.service_level, 'o': n.service_level}, {'c': 'eta_date', 's': o.eta_date, 'o': n.eta_date},
         {'c': 'remarks', 's': o.remarks, 'o': n.remarks}] AS cells
      FROM o JOIN n ON o.file_path = n.file_path AND o.file_nbr IS NOT DISTINCT FROM n.file_nbr)
SELECT file_path, file_nbr, x.c AS column_name, x.s AS self, x.o AS other
FROM (SELECT file_path, file_nbr, unnest(cells) AS x FROM j) WHERE x.s IS DISTINCT FROM x.o
