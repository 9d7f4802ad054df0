-- Membership of every customer id in the map, the key table and the subscriptions.
WITH u AS (SELECT id AS customer_id FROM customer_map UNION SELECT customer_id FROM api_keys UNION SELECT customer_id FROM subscriptions)
SELECT customer_id, customer_id IN (SELECT id FROM customer_map) AS in_map,
       customer_id IN (SELECT customer_id FROM api_keys) AS in_keys,
       customer_id IN (SELECT customer_id FROM subscriptions) AS in_subs
FROM u WHERE customer_id IS NOT NULL
