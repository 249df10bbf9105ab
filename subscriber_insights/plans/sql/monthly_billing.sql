-- Amounts invoiced, paid and failed per customer and UTC month, over unique events.
WITH u AS (
  SELECT * FROM event_archive
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
)
SELECT customer_id, CAST(date_trunc('month', timezone('UTC', event_time)) AS DATE) AS month,
       coalesce(sum(payload.amount) FILTER (WHERE event_type = 'invoice'), 0.0) AS invoiced,
       coalesce(sum(payload.amount) FILTER (WHERE event_type = 'payment' AND payload.status = 'paid'), 0.0) AS paid,
       coalesce(sum(payload.amount) FILTER (WHERE event_type = 'payment' AND payload.status = 'failed'), 0.0) AS failed
FROM u
WHERE event_type IN ('invoice', 'payment')
GROUP BY 1, 2
