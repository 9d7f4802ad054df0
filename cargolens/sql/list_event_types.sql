-- Every registered event type.
SELECT event_type FROM event_types
