-- Each shipment's states as versions with the time from and to which they held.
WITH s AS (SELECT file_nbr, event_time, row(bill_to_nbr, source_system, shipper_name, consignee_name, origin_city, dest_city, pieces, weight_lb, service_level, eta_date, remarks) AS state, bill_to_nbr, source_system, shipper_name, consignee_name, origin_city, dest_city, pieces, weight_lb, service_level, eta_date, remarks
  FROM (SELECT *, CASE WHEN regexp_full_match(event_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{3})?') AND NOT starts_with(event_date, '1900-01-01 00:00:00') THEN try_strptime(event_date, ['%Y-%m-%d %H:%M:%S.%g', '%Y-%m-%d %H:%M:%S']) END AS event_time
        FROM feed_rows WHERE regexp_extract(file_path, '/prod-([^/]*?)-diff\.csv000[^/]*$', 1) LIKE '%shipment-info%' AND record_type = 'NEW' AND file_nbr IS NOT NULL)
  WHERE event_time IS NOT NULL QUALIFY row_number() OVER (PARTITION BY file_nbr, event_time ORDER BY file_path DESC, line_no DESC) = 1),
o AS (SELECT * FROM s WINDOW w AS (PARTITION BY file_nbr ORDER BY event_time)
      QUALIFY row_number() OVER w = 1 OR state IS DISTINCT FROM lag(state) OVER w)
SELECT file_nbr, row_number() OVER w, event_time, lead(event_time) OVER w, bill_to_nbr, source_system, shipper_name, consignee_name, origin_city, dest_city, pieces, weight_lb, service_level, eta_date, remarks
FROM o WINDOW w AS (PARTITION BY file_nbr ORDER BY event_time)
