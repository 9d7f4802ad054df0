-- Subscriptions of unknown customers or event types, and key holders without subscriptions.
SELECT 'unknown_customer' AS finding, customer_id, event_type FROM subscriptions s
WHERE NOT EXISTS (SELECT 1 FROM customer_map c WHERE c.id = s.customer_id)
UNION ALL
SELECT 'unknown_type', customer_id, event_type FROM subscriptions s
WHERE NOT EXISTS (SELECT 1 FROM event_types e WHERE e.event_type = s.event_type)
UNION ALL
SELECT DISTINCT 'unsubscribed_key_holder', customer_id, CAST(NULL AS VARCHAR) FROM api_keys k
WHERE customer_id IS DISTINCT FROM 'admin' AND NOT EXISTS (SELECT 1 FROM subscriptions s WHERE s.customer_id = k.customer_id)
