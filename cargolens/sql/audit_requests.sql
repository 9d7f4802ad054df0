-- The customer behind each request's key and the gateway's decision.
SELECT r.request_id, k.customer_id,
       CASE WHEN r.api_key IS NULL OR r.api_key = '' OR k.customer_id IS NULL THEN 'Deny'
            WHEN r.http_method = 'POST' AND r.resource_path = '/events' AND k.customer_id IS DISTINCT FROM 'admin' THEN 'Deny'
            ELSE 'Allow' END AS decision,
       CASE WHEN r.api_key IS NULL OR r.api_key = '' OR k.customer_id IS NULL THEN 'Customer Id not found.'
            WHEN r.http_method = 'POST' AND r.resource_path = '/events' AND k.customer_id IS DISTINCT FROM 'admin' THEN 'API can only be accessed by admins.'
            END AS reason
FROM api_requests r LEFT JOIN api_keys k ON r.api_key = k.api_key
