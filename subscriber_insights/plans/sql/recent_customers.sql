-- The ten most recently active customers by last event time.
SELECT CAST(row_number() OVER (ORDER BY last_event_time DESC NULLS LAST, customer_id) AS INTEGER) AS place,
       customer_id, last_event_type, last_event_time
FROM operations_state
ORDER BY last_event_time DESC NULLS LAST, customer_id
LIMIT 10
