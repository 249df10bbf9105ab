-- Stored rows per event type.
SELECT event_type, count(event_id) AS events
FROM event_archive
GROUP BY event_type
