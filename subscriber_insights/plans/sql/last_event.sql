-- Per customer: the highest-seq unique event's seq, time and type.
WITH u AS (
  SELECT * FROM event_archive
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
)
SELECT customer_id, max(seq) AS last_seq, arg_max(event_time, seq) AS last_event_time,
       arg_max(event_type, seq) AS last_event_type
FROM u GROUP BY customer_id
