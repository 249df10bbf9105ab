-- Unique events (lowest seq per id) per event type.
WITH u AS (
  SELECT * FROM event_archive
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
)
SELECT event_type, count(event_id) AS events FROM u GROUP BY event_type
