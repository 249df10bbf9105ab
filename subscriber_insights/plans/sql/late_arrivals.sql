-- Unique events that arrived after a later-dated earlier arrival of the same customer.
WITH u AS (
  SELECT * FROM event_archive
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
), w AS (
  SELECT event_id, customer_id, seq, event_time,
         max(event_time) OVER (PARTITION BY customer_id ORDER BY seq
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM u
)
SELECT event_id, customer_id, seq, event_time,
       (epoch_us(newest) - epoch_us(event_time)) / 1000000.0 AS lateness_seconds
FROM w
WHERE event_time < newest
