-- Distinct shipments, files and statuses per bill-to customer, the null customer included.
SELECT bill_to_nbr, count(DISTINCT file_nbr) AS shipments, count(DISTINCT file_path) AS files,
       count(DISTINCT order_status) AS statuses,
       count(DISTINCT order_status) + max(CASE WHEN order_status IS NULL THEN 1 ELSE 0 END) AS statuses_with_null
FROM feed_rows GROUP BY bill_to_nbr
