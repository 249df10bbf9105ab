-- Saved alerts unchanged plus new failed-payment alerts whose id is absent.
WITH u AS (
  SELECT * FROM event_archive
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
), a AS (
  SELECT event_id, customer_id, 'failed_payment' AS alert_type,
         'Payment failed: ' || coalesce(CAST(payload.amount AS VARCHAR), '0') AS message,
         event_time AS created_at, false AS resolved
  FROM u WHERE event_type = 'payment' AND payload.status = 'failed'
)
SELECT event_id, customer_id, alert_type, message, created_at, resolved FROM alert_state
UNION ALL
SELECT * FROM a WHERE NOT EXISTS (SELECT 1 FROM alert_state s WHERE s.event_id = a.event_id)
