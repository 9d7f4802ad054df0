-- Outcome of every new-event-type request (admins only) applied in arrival order.
WITH r AS (SELECT r.request_id, r.received_at, k.customer_id,
             coalesce(json_valid(r.body), false) AS ok, r.body AS raw
           FROM api_requests r LEFT JOIN api_keys k ON r.api_key = k.api_key
           WHERE r.http_method = 'POST' AND r.resource_path = '/events'),
r2 AS (SELECT *, CASE WHEN ok THEN raw ELSE '{}' END AS b0 FROM r),
r3 AS (SELECT *, ok AND json_type(b0) = 'OBJECT' AS is_obj, CASE WHEN ok AND json_type(b0) = 'OBJECT' THEN b0 ELSE '{}' END AS body FROM r2),
v AS (SELECT *, CASE WHEN is_obj AND json_type(body, '$.EventType') = 'VARCHAR' THEN json_extract_string(body, '$.EventType') END AS et FROM r3),
x AS (SELECT *, EXISTS (SELECT 1 FROM event_types t WHERE t.event_type = v.et) AS exists_,
             row_number() OVER (PARTITION BY et, (customer_id = 'admin' AND et IS NOT NULL) ORDER BY received_at, request_id) AS rk
      FROM v)
SELECT request_id, et AS event_type,
       CASE WHEN customer_id IS NULL THEN 403 WHEN customer_id <> 'admin' THEN 403 WHEN et IS NULL THEN 400
            WHEN NOT exists_ AND rk = 1 THEN 200 ELSE 409 END AS http_status,
       CASE WHEN customer_id IS NULL THEN 'Customer Id not found.' WHEN customer_id <> 'admin' THEN 'API can only be accessed by admins.'
            WHEN et IS NULL THEN 'Invalid request' WHEN NOT exists_ AND rk = 1 THEN 'Event type created'
            ELSE 'Event type already exists.' END AS message
FROM x
