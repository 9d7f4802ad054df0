-- Full outer join of feed bill-to keys with the customer map, null keys matching null keys.
WITH l AS (SELECT DISTINCT bill_to_nbr, source_system FROM feed_rows)
SELECT CASE WHEN l.present THEN l.bill_to_nbr ELSE c.cust_nbr END AS bill_to_nbr,
       CASE WHEN l.present THEN l.source_system ELSE c.source_system END AS source_system,
       c.id, CASE WHEN l.present AND c.present THEN 'both' WHEN l.present THEN 'left_only' ELSE 'right_only' END AS side
FROM (SELECT *, true AS present FROM l) l
FULL OUTER JOIN (SELECT *, true AS present FROM customer_map) c
  ON l.bill_to_nbr IS NOT DISTINCT FROM c.cust_nbr AND l.source_system IS NOT DISTINCT FROM c.source_system
