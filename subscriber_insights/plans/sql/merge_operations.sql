-- Saved summaries folded with a summary of unique events not yet in the processed ledger.
WITH u AS (
  SELECT *, coalesce(event_type = 'payment' AND payload.status = 'failed', false) AS failed
  FROM event_archive
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
), fresh AS (
  SELECT * FROM u WHERE NOT EXISTS (SELECT 1 FROM processed_ledger l WHERE l.event_id = u.event_id)
), b AS (
  SELECT customer_id,
         arg_max(event_time, seq) AS last_event_time,
         arg_max(event_type, seq) AS last_event_type,
         arg_max(payload.status, seq) FILTER (WHERE payload.status IS NOT NULL) AS payment_status,
         CAST(round(arg_max(payload.amount, seq) FILTER (WHERE payload.amount IS NOT NULL)) AS DECIMAL(10,0)) AS payment_amount,
         CAST(count(*) FILTER (WHERE failed) AS INTEGER) AS failed_payments,
         CASE WHEN count(*) FILTER (WHERE failed) >= 2 OR arg_max(failed, seq) THEN 'high' ELSE 'normal' END AS alert_level,
         count(*) AS events_processed
  FROM fresh GROUP BY customer_id
)
SELECT coalesce(b.customer_id, s.customer_id) AS customer_id,
       CASE WHEN b.customer_id IS NOT NULL THEN b.last_event_time ELSE s.last_event_time END AS last_event_time,
       CASE WHEN b.customer_id IS NOT NULL THEN b.last_event_type ELSE s.last_event_type END AS last_event_type,
       CASE WHEN b.customer_id IS NOT NULL THEN coalesce(b.payment_status, s.payment_status) ELSE s.payment_status END AS payment_status,
       CASE WHEN b.customer_id IS NOT NULL THEN coalesce(b.payment_amount, s.payment_amount) ELSE s.payment_amount END AS payment_amount,
       CAST(coalesce(s.failed_payments, 0) + coalesce(b.failed_payments, 0) AS INTEGER) AS failed_payments,
       CASE WHEN b.customer_id IS NULL THEN s.alert_level
            WHEN coalesce(s.failed_payments, 0) + b.failed_payments >= 2 THEN 'high'
            ELSE b.alert_level END AS alert_level,
       coalesce(s.events_processed, 0) + coalesce(b.events_processed, 0) AS events_processed
FROM operations_state s FULL OUTER JOIN b ON s.customer_id = b.customer_id
