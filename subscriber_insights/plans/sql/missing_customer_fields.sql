-- Required customer keys absent from each object-bodied message's customer object.
WITH m AS (
  SELECT seq, CASE WHEN json_valid(body) THEN body END AS j FROM event_messages
)
SELECT seq,
       list_sort([x FOR x IN [
         CASE WHEN json_type(j, '$.customer.contract_type') IS NULL THEN 'contract_type' END,
         CASE WHEN json_type(j, '$.customer.internet_service') IS NULL THEN 'internet_service' END,
         CASE WHEN json_type(j, '$.customer.payment_method') IS NULL THEN 'payment_method' END,
         CASE WHEN json_type(j, '$.customer.tenure_months') IS NULL THEN 'tenure_months' END
       ] IF x IS NOT NULL]) AS missing
FROM m
WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.customer') = 'OBJECT'
