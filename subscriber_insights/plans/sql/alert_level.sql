-- Per customer: failed payments, whether the last arrival failed, and the alert level.
WITH u AS (
  SELECT *, coalesce(event_type = 'payment' AND payload.status = 'failed', false) AS failed
  FROM event_archive
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
)
SELECT customer_id,
       CAST(count(*) FILTER (WHERE failed) AS INTEGER) AS failed_payments,
       arg_max(failed, seq) AS last_is_failed,
       CASE WHEN count(*) FILTER (WHERE failed) >= 2 OR arg_max(failed, seq) THEN 'high' ELSE 'normal' END AS alert_level
FROM u GROUP BY customer_id
