-- Payments, failed payments and their ratio over every stored payment row.
WITH p AS (
  SELECT count(event_id) AS payments,
         CAST(sum(CASE WHEN payload.status = 'failed' THEN 1 ELSE 0 END) AS BIGINT) AS failed_payments
  FROM event_archive WHERE event_type = 'payment'
)
SELECT payments, failed_payments,
       CASE WHEN payments > 0 THEN failed_payments / payments ELSE 0.0 END AS failure_rate
FROM p
