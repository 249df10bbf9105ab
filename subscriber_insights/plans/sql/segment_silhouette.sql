-- Silhouette of the saved model's assignment by brute force over all customer pairs,
-- with squared Euclidean distance.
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
), p AS (
  SELECT f.*, d.segment FROM f JOIN d USING (customer_id)
  QUALIFY row_number() OVER (PARTITION BY f.customer_id ORDER BY d.d2, d.segment) = 1
), sizes AS (
  SELECT segment, count(*) AS n FROM p GROUP BY segment
), pair AS (
  SELECT x.customer_id, x.segment AS own, y.segment AS other,
         sum((x.tenure_months - y.tenure_months) * (x.tenure_months - y.tenure_months)
           + (x.monthly_charge - y.monthly_charge) * (x.monthly_charge - y.monthly_charge)
           + (x.support_calls - y.support_calls) * (x.support_calls - y.support_calls)
           + (x.usage_gb - y.usage_gb) * (x.usage_gb - y.usage_gb)
           + (x.failed_payments - y.failed_payments) * (x.failed_payments - y.failed_payments)) AS total
  FROM p x JOIN p y ON x.customer_id <> y.customer_id
  GROUP BY x.customer_id, x.segment, y.segment
), ab AS (
  SELECT p.customer_id, so.n AS n_own,
         (SELECT pr.total FROM pair pr WHERE pr.customer_id = p.customer_id AND pr.other = p.segment) / (so.n - 1) AS a,
         (SELECT min(pr.total / s2.n) FROM pair pr JOIN sizes s2 ON s2.segment = pr.other
           WHERE pr.customer_id = p.customer_id AND pr.other <> p.segment) AS b
  FROM p JOIN sizes so ON so.segment = p.segment
), s AS (
  SELECT CASE WHEN n_own <= 1 THEN 0.0
              WHEN a < b THEN 1.0 - a / b
              WHEN a > b THEN b / a - 1.0
              ELSE 0.0 END AS s
  FROM ab
)
SELECT CASE WHEN (SELECT count(*) FROM sizes) < 2 THEN NULL ELSE (SELECT avg(s) FROM s) END AS silhouette
