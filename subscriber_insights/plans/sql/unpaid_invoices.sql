-- Invoices not covered by the customer's payments, which pay the oldest ones first.
WITH u AS (
  SELECT * FROM event_archive QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
), m AS (
  SELECT event_id, customer_id, event_type, event_time, payload.invoice_id AS invoice_id, payload.status AS status,
         CAST(round(TRY_CAST(CAST(payload.amount AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DECIMAL(18, 2)) AS amount
  FROM u WHERE isfinite(payload.amount)
), p AS (
  SELECT customer_id, sum(amount) AS paid FROM m
  WHERE amount > 0 AND event_type = 'payment' AND status = 'paid' GROUP BY customer_id
), i AS (
  SELECT *, sum(amount) OVER (PARTITION BY customer_id ORDER BY event_time, event_id ROWS UNBOUNDED PRECEDING) AS invoiced
  FROM m WHERE amount > 0 AND event_type = 'invoice'
)
SELECT event_id, customer_id, invoice_id, event_time AS invoiced_at, amount,
       CAST(least(amount, invoiced - coalesce(paid, 0)) AS DECIMAL(18, 2)) AS open_amount
FROM i LEFT JOIN p USING (customer_id)
WHERE invoiced > coalesce(paid, 0)
