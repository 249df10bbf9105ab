-- The three insights as one long table of (insight, item, measure, measure_value).
WITH v AS (
  SELECT event_type, count(event_id) AS events FROM event_archive GROUP BY event_type
), p AS (
  SELECT count(event_id) AS payments,
         CAST(sum(CASE WHEN payload.status = 'failed' THEN 1 ELSE 0 END) AS BIGINT) AS failed_payments
  FROM event_archive WHERE event_type = 'payment'
), u AS (
  SELECT customer.internet_service AS internet_service, avg(payload.data_gb) AS average_data_gb,
         CAST(sum(payload.minutes) AS BIGINT) AS minutes
  FROM event_archive WHERE event_type = 'usage' GROUP BY customer.internet_service
)
SELECT 'event_volume' AS insight, event_type AS item, 'events' AS measure, CAST(events AS DOUBLE) AS measure_value FROM v
UNION ALL SELECT 'payment_failure_rate', NULL, 'payments', CAST(payments AS DOUBLE) FROM p
UNION ALL SELECT 'payment_failure_rate', NULL, 'failed_payments', CAST(failed_payments AS DOUBLE) FROM p
UNION ALL SELECT 'payment_failure_rate', NULL, 'failure_rate',
                 CASE WHEN payments > 0 THEN failed_payments / payments ELSE 0.0 END FROM p
UNION ALL SELECT 'usage_by_service', internet_service, 'average_data_gb', average_data_gb FROM u
UNION ALL SELECT 'usage_by_service', internet_service, 'minutes', CAST(minutes AS DOUBLE) FROM u
