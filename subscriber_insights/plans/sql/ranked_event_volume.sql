-- Event types by descending volume, then type.
WITH v AS (SELECT event_type, count(event_id) AS events FROM event_archive GROUP BY event_type)
SELECT CAST(row_number() OVER (ORDER BY events DESC, event_type ASC) AS INTEGER) AS place, event_type, events
FROM v
