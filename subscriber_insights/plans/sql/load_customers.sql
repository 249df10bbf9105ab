-- The six used workbook columns under snake-case names.
SELECT CAST(CustomerID AS BIGINT) AS customer_id, CAST(Tenure AS INTEGER) AS tenure,
       CAST(MonthlyCharges AS DOUBLE) AS monthly_charges, ContractType AS contract_type,
       InternetService AS internet_service, PaymentMethod AS payment_method
FROM customer_master
