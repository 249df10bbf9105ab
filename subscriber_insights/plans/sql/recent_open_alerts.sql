-- The ten newest unresolved alerts.
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, event_id) AS INTEGER) AS place,
       event_id, customer_id, alert_type, message, created_at
FROM alert_state
WHERE NOT resolved
ORDER BY created_at DESC, event_id
LIMIT 10
