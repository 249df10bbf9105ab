-- Every archived delivery as stored.
SELECT seq, event_id, event_time, event_type, customer_id, customer, payload
FROM event_archive
