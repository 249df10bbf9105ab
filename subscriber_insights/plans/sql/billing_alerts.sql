-- One unresolved alert per unique failed payment.
WITH u AS (
  SELECT * FROM event_archive
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
)
SELECT event_id, customer_id, 'failed_payment' AS alert_type,
       'Payment failed: ' || coalesce(CAST(payload.amount AS VARCHAR), '0') AS message,
       event_time AS created_at, false AS resolved
FROM u
WHERE event_type = 'payment' AND payload.status = 'failed'
