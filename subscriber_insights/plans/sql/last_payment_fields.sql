-- Per customer: latest non-null status and, independently, latest non-null amount.
WITH u AS (
  SELECT * FROM event_archive
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
)
SELECT customer_id,
       arg_max(payload.status, seq) FILTER (WHERE payload.status IS NOT NULL) AS payment_status,
       arg_max(payload.amount, seq) FILTER (WHERE payload.amount IS NOT NULL) AS payment_amount
FROM u GROUP BY customer_id
