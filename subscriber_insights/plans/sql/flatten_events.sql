-- Archived deliveries with nested customer and payload fields as plain columns.
SELECT seq, event_id, event_time, event_type, customer_id,
       customer.contract_type AS contract_type, customer.internet_service AS internet_service,
       customer.payment_method AS payment_method, customer.tenure_months AS tenure_months,
       payload.data_gb AS data_gb, payload.minutes AS minutes, payload.invoice_id AS invoice_id,
       payload.amount AS amount, payload.status AS status, payload.method AS method,
       payload.reason AS reason, payload.resolution_minutes AS resolution_minutes,
       payload.from_plan AS from_plan, payload.to_plan AS to_plan
FROM event_archive
