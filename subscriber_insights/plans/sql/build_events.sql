-- Envelope events built from activity rows of a known type with a master row; the id is a
-- version-5-shaped UUID from SHA-256 of 'subscriber-activity:' and the activity key.
WITH a AS (
  SELECT a.*, m.ContractType, m.InternetService, m.PaymentMethod, m.Tenure,
         substr(sha256('subscriber-activity:' || CAST(a.activity_key AS VARCHAR)), 1, 32) AS h
  FROM activity_feed a JOIN customer_master m ON a.customer_id = m.CustomerID
  WHERE a.activity_type IN ('usage', 'invoice', 'payment', 'support_call', 'plan_change')
)
SELECT activity_key AS source_key,
       substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-5' || substr(h, 14, 3) || '-'
         || substr('89ab', ((position(substr(h, 17, 1) IN '0123456789abcdef') - 1) % 4) + 1, 1)
         || substr(h, 18, 3) || '-' || substr(h, 21, 12) AS event_id,
       occurred_at AS event_time,
       activity_type AS event_type,
       customer_id,
       {'contract_type': ContractType, 'internet_service': InternetService,
        'payment_method': PaymentMethod, 'tenure_months': CAST(Tenure AS BIGINT)} AS customer,
       {'data_gb': CASE WHEN activity_type = 'usage' THEN data_gb END,
        'minutes': CASE WHEN activity_type = 'usage' THEN minutes END,
        'invoice_id': CASE WHEN activity_type = 'invoice' THEN invoice_ref END,
        'amount': CASE WHEN activity_type IN ('invoice', 'payment') THEN amount END,
        'status': CASE WHEN activity_type IN ('invoice', 'payment') THEN status END,
        'method': CASE WHEN activity_type = 'payment' THEN PaymentMethod END,
        'reason': CASE WHEN activity_type IN ('support_call', 'plan_change') THEN reason END,
        'resolution_minutes': CASE WHEN activity_type = 'support_call' THEN resolution_minutes END,
        'from_plan': CASE WHEN activity_type = 'plan_change' THEN InternetService END,
        'to_plan': CASE WHEN activity_type = 'plan_change' THEN to_plan END} AS payload
FROM a
