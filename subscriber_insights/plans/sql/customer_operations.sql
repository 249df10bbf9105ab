-- Per-customer operational summary over unique events; "last" means highest seq.
WITH u AS (
  SELECT *, coalesce(event_type = 'payment' AND payload.status = 'failed', false) AS failed
  FROM event_archive
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
)
SELECT customer_id,
       arg_max(event_time, seq) AS last_event_time,
       arg_max(event_type, seq) AS last_event_type,
       arg_max(payload.status, seq) FILTER (WHERE payload.status IS NOT NULL) AS payment_status,
       CAST(round(arg_max(payload.amount, seq) FILTER (WHERE payload.amount IS NOT NULL)) AS DECIMAL(10,0)) AS payment_amount,
       CAST(count(*) FILTER (WHERE failed) AS INTEGER) AS failed_payments,
       CASE WHEN count(*) FILTER (WHERE failed) >= 2 OR arg_max(failed, seq) THEN 'high' ELSE 'normal' END AS alert_level,
       count(*) AS events_processed
FROM u
GROUP BY customer_id
