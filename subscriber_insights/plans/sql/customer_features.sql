-- Five behaviour features per customer over every stored row.
SELECT customer_id,
       coalesce(avg(customer.tenure_months), 0.0) AS tenure_months,
       coalesce(avg(CASE WHEN event_type = 'invoice' THEN payload.amount END), 0.0) AS monthly_charge,
       count(*) FILTER (WHERE event_type = 'support_call') AS support_calls,
       coalesce(sum(CASE WHEN event_type = 'usage' THEN payload.data_gb END), 0.0) AS usage_gb,
       count(*) FILTER (WHERE event_type = 'payment' AND payload.status = 'failed') AS failed_payments
FROM event_archive
GROUP BY customer_id
