-- Customers per whole-history segment, and those whose segment after the default cutoff differs.
WITH h AS (
  SELECT false AS recent, * FROM event_archive
  UNION ALL
  SELECT true, * FROM event_archive WHERE event_time > TIMESTAMPTZ '2026-09-15 10:00:00+00'
), f AS (
  SELECT recent, customer_id,
         coalesce(avg(customer.tenure_months), 0.0) AS tenure_months,
         coalesce(avg(CASE WHEN event_type = 'invoice' THEN payload.amount END), 0.0) AS monthly_charge,
         CAST(count(*) FILTER (WHERE event_type = 'support_call') AS DOUBLE) AS support_calls,
         coalesce(sum(CASE WHEN event_type = 'usage' THEN payload.data_gb END), 0.0) AS usage_gb,
         CAST(count(*) FILTER (WHERE event_type = 'payment' AND payload.status = 'failed') AS DOUBLE) AS failed_payments
  FROM h GROUP BY recent, customer_id
), d AS (
  SELECT f.recent, f.customer_id, c.segment,
         (f.tenure_months - c.tenure_months) * (f.tenure_months - c.tenure_months)
       + (f.monthly_charge - c.monthly_charge) * (f.monthly_charge - c.monthly_charge)
       + (f.support_calls - c.support_calls) * (f.support_calls - c.support_calls)
       + (f.usage_gb - c.usage_gb) * (f.usage_gb - c.usage_gb)
       + (f.failed_payments - c.failed_payments) * (f.failed_payments - c.failed_payments) AS d2
  FROM f CROSS JOIN segment_centroids c
), a AS (
  SELECT recent, customer_id, segment FROM d
  QUALIFY row_number() OVER (PARTITION BY recent, customer_id ORDER BY d2, segment) = 1
)
SELECT CAST(w.segment AS INTEGER) AS segment, count(*) AS customers,
       count(*) FILTER (WHERE w.segment <> r.segment) AS drifted
FROM a w JOIN a r ON w.customer_id = r.customer_id AND NOT w.recent AND r.recent
GROUP BY w.segment
