-- Outcome of every subscribe request applied in arrival order.
WITH r AS (SELECT r.request_id, r.received_at, k.customer_id,
             coalesce(json_valid(r.body), false) AS ok, r.body AS raw
           FROM api_requests r LEFT JOIN api_keys k ON r.api_key = k.api_key
           WHERE r.http_method = 'POST' AND r.resource_path = '/webhook'),
r2 AS (SELECT *, CASE WHEN ok THEN raw ELSE '{}' END AS b0 FROM r),
r3 AS (SELECT *, ok AND json_type(b0) = 'OBJECT' AS is_obj, CASE WHEN ok AND json_type(b0) = 'OBJECT' THEN b0 ELSE '{}' END AS body FROM r2),
v AS (SELECT *,
        CASE WHEN is_obj AND json_type(body, '$.EventType') = 'VARCHAR' THEN json_extract_string(body, '$.EventType') END AS et,
        CASE WHEN is_obj AND json_type(body, '$.Endpoint') = 'VARCHAR' THEN json_extract_string(body, '$.Endpoint') END AS ep,
        is_obj AND json_type(body, '$.SharedSecret') = 'VARCHAR' AS has_secret,
        CASE WHEN is_obj AND json_type(body, '$.Preference') = 'VARCHAR' THEN json_extract_string(body, '$.Preference') END AS pref
      FROM r3),
w AS (SELECT *, coalesce(et IS NOT NULL AND ep IS NOT NULL AND has_secret AND pref IN ('fullPayload', 'Change')
                          AND regexp_full_match(ep, '(?i)https://[^/?#\s:@]+(:[0-9]+)?([/?#][^\s]*)?'), false) AS valid FROM v),
x AS (SELECT *, EXISTS (SELECT 1 FROM subscriptions s WHERE s.customer_id = w.customer_id AND s.event_type = w.et) AS exists_,
             EXISTS (SELECT 1 FROM event_types t WHERE t.event_type = w.et) AS known,
             row_number() OVER (PARTITION BY customer_id, et, (customer_id IS NOT NULL AND valid) ORDER BY received_at, request_id) AS rk
      FROM w)
SELECT request_id, customer_id,
       CASE WHEN customer_id IS NULL THEN 403 WHEN NOT valid THEN 400 WHEN exists_ OR (known AND rk > 1) THEN 400
            WHEN NOT known THEN 400 ELSE 200 END AS http_status,
       CASE WHEN customer_id IS NULL THEN 'Customer Id not found.' WHEN NOT valid THEN 'Invalid request'
            WHEN exists_ OR (known AND rk > 1) THEN 'Subscription already exists'
            WHEN NOT known THEN 'EventType does not exists.' ELSE 'Subscription successfully added' END AS message
FROM x
