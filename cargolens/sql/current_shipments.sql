-- Every shipment as the feed's files left it: its last NEW row, unless a later file removed it.
WITH f AS (SELECT *, nullif(regexp_extract(file_path, '[^/]*-([^-/]*)-[^-/]*-[^-/]*-diff\.csv000$', 1), '') AS stamp
           FROM (SELECT file_path FROM feed_rows UNION SELECT file_path FROM file_notices WHERE starts_with(event_name, 'ObjectCreated:'))),
n AS (SELECT file_path, min(notified_at) AS arrived FROM file_notices WHERE starts_with(event_name, 'ObjectCreated:') GROUP BY file_path),
p AS (SELECT file_path, row_number() OVER (ORDER BY stamp NULLS FIRST, arrived NULLS LAST, file_path) AS place FROM f LEFT JOIN n USING (file_path)),
r AS (SELECT * FROM feed_rows JOIN p USING (file_path)
      WHERE regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%shipment-info%' AND file_nbr IS NOT NULL AND record_type IN ('OLD', 'NEW')),
s AS (SELECT file_nbr, place, any_value(file_path) AS file_path, bool_or(record_type = 'NEW') AS present FROM r GROUP BY file_nbr, place),
removed AS (SELECT file_nbr, max(place) AS place FROM s WHERE NOT present GROUP BY file_nbr),
i AS (SELECT s.file_nbr, arg_min(s.file_path, s.place) AS inserted_by, max(s.place) AS place FROM s LEFT JOIN removed USING (file_nbr)
      WHERE removed.place IS NULL OR s.place > removed.place GROUP BY s.file_nbr)
SELECT r.file_nbr, id, bill_to_nbr, source_system, event_date, house_bill, shipper_name, consignee_name, origin_city, dest_city, pieces, weight_lb,
       service_level, eta_date, remarks, file_path, line_no, inserted_by
FROM r JOIN i ON i.file_nbr = r.file_nbr AND i.place = r.place WHERE record_type = 'NEW'
QUALIFY row_number() OVER (PARTITION BY r.file_nbr ORDER BY line_no DESC) = 1
