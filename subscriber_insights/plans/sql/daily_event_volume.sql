-- Stored rows per UTC calendar day of event time and event type.
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_day, event_type, count(*) AS events
FROM event_archive
GROUP BY 1, 2
