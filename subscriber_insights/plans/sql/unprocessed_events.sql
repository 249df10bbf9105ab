-- Unique events whose id is not in the processed ledger.
WITH u AS (
  SELECT * FROM event_archive
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
)
SELECT seq, event_id, event_time, event_type, customer_id
FROM u
WHERE NOT EXISTS (SELECT 1 FROM processed_ledger l WHERE l.event_id = u.event_id)
