-- Every customer against every event type, with its subscription preference.
WITH c AS (SELECT DISTINCT id AS customer_id FROM customer_map),
p AS (SELECT customer_id, event_type, min(preference) AS preference FROM subscriptions GROUP BY ALL)
SELECT c.customer_id, e.event_type, p.preference, p.preference IS NOT NULL AS subscribed
FROM c CROSS JOIN event_types e LEFT JOIN p ON p.customer_id = c.customer_id AND p.event_type = e.event_type
