-- Typed subscription fields of every non-null request body, malformed bodies flagged.
WITH r AS (SELECT request_id, coalesce(json_valid(body), false) AS ok, body AS raw FROM api_requests WHERE body IS NOT NULL),
r2 AS (SELECT *, CASE WHEN ok THEN raw ELSE '{}' END AS b0 FROM r),
r3 AS (SELECT *, ok AND json_type(b0) = 'OBJECT' AS is_obj, CASE WHEN ok AND json_type(b0) = 'OBJECT' THEN b0 ELSE '{}' END AS b FROM r2)
SELECT request_id,
       CASE WHEN is_obj AND json_type(b, '$.EventType') = 'VARCHAR' THEN json_extract_string(b, '$.EventType') END AS event_type,
       CASE WHEN is_obj AND json_type(b, '$.Endpoint') = 'VARCHAR' THEN json_extract_string(b, '$.Endpoint') END AS endpoint,
       CASE WHEN is_obj THEN coalesce(json_type(b, '$.SharedSecret') = 'VARCHAR', false) END AS shared_secret_present,
       CASE WHEN is_obj AND json_type(b, '$.Preference') = 'VARCHAR' THEN json_extract_string(b, '$.Preference') END AS preference,
       NOT is_obj AS malformed
FROM r3
