-- Shipper and consignee rows stacked by role.
SELECT 'shipper' AS role, order_no, ship_name AS name, ship_city AS city, ship_state AS state, ship_zip AS zip, ship_country AS country FROM shippers
UNION ALL
SELECT 'consignee', order_no, con_name, con_city, con_state, con_zip, con_country FROM consignees
