-- Open alerts with the next payment after each and the customer's segment.
WITH f AS (
  SELECT customer_id,
         coalesce(avg(customer.tenure_months), 0.0) AS tenure_months,
         coalesce(avg(CASE WHEN event_type = 'invoice' THEN payload.amount END), 0.0) AS monthly_charge,
         CAST(count(*) FILTER (WHERE event_type = 'support_call') AS DOUBLE) AS support_calls,
         coalesce(sum(CASE WHEN event_type = 'usage' THEN payload.data_gb END), 0.0) AS usage_gb,
         CAST(count(*) FILTER (WHERE event_type = 'payment' AND payload.status = 'failed') AS DOUBLE) AS failed_payments
  FROM event_archive GROUP BY customer_id
), d AS (
  SELECT f.customer_id, c.segment,
         (f.tenure_months - c.tenure_months) * (f.tenure_months - c.tenure_months)
       + (f.monthly_charge - c.monthly_charge) * (f.monthly_charge - c.monthly_charge)
       + (f.support_calls - c.support_calls) * (f.support_calls - c.support_calls)
       + (f.usage_gb - c.usage_gb) * (f.usage_gb - c.usage_gb)
       + (f.failed_payments - c.failed_payments) * (f.failed_payments - c.failed_payments) AS d2
  FROM f CROSS JOIN segment_centroids c
), a AS (
  SELECT customer_id, segment FROM d
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY d2, segment) = 1
)
SELECT o.event_id, o.customer_id, o.message, o.created_at,
       (SELECT min(e.event_time) FROM event_archive e
        WHERE e.customer_id = o.customer_id AND e.event_time > o.created_at
          AND e.event_type = 'payment' AND e.payload.status = 'paid') AS paid_at,
       CAST(a.segment AS INTEGER) AS segment
FROM alert_state o LEFT JOIN a USING (customer_id)
WHERE NOT o.resolved
