-- The ten newest alerts, resolved or not.
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, event_id) AS INTEGER) AS place,
       event_id, customer_id, message, created_at, resolved
FROM alert_state
ORDER BY created_at DESC, event_id
LIMIT 10
