-- Activity rows with the matching customer's stored attributes.
SELECT a.activity_key, a.customer_id, a.activity_type, a.occurred_at,
       m.ContractType AS contract_type, m.InternetService AS internet_service,
       m.PaymentMethod AS payment_method, m.Tenure AS tenure
FROM activity_feed a JOIN customer_master m ON a.customer_id = m.CustomerID
