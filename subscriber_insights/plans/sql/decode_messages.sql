-- Object-bodied raw messages decoded into the envelope without validation.
WITH m AS (
  SELECT seq, CASE WHEN json_valid(body) THEN body END AS j FROM event_messages
)
SELECT seq,
       CASE WHEN json_type(j, '$.event_id') = 'VARCHAR' THEN j ->> '$.event_id' END AS event_id,
       CASE WHEN json_type(j, '$.event_time') = 'VARCHAR' AND regexp_full_match(j ->> '$.event_time', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2})?(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(CASE WHEN regexp_matches(j ->> '$.event_time', '(Z|[+-]\d{2}:\d{2})$') THEN j ->> '$.event_time' ELSE (j ->> '$.event_time') || 'Z' END AS TIMESTAMPTZ) END AS event_time,
       CASE WHEN json_type(j, '$.event_type') = 'VARCHAR' THEN j ->> '$.event_type' END AS event_type,
       CASE WHEN json_type(j, '$.customer_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.customer_id' AS BIGINT) END AS customer_id,
       CASE WHEN json_type(j, '$.customer') = 'OBJECT' THEN {'contract_type': CASE WHEN json_type(j, '$.customer.contract_type') = 'VARCHAR' THEN j ->> '$.customer.contract_type' END,
         'internet_service': CASE WHEN json_type(j, '$.customer.internet_service') = 'VARCHAR' THEN j ->> '$.customer.internet_service' END,
         'payment_method': CASE WHEN json_type(j, '$.customer.payment_method') = 'VARCHAR' THEN j ->> '$.customer.payment_method' END,
         'tenure_months': CASE WHEN json_type(j, '$.customer.tenure_months') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.customer.tenure_months' AS BIGINT) END} END AS customer,
       CASE WHEN json_type(j, '$.payload') = 'OBJECT' THEN {'data_gb': CASE WHEN json_type(j, '$.payload.data_gb') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(j ->> '$.payload.data_gb' AS DOUBLE) END,
         'minutes': CASE WHEN json_type(j, '$.payload.minutes') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.payload.minutes' AS BIGINT) END,
         'invoice_id': CASE WHEN json_type(j, '$.payload.invoice_id') = 'VARCHAR' THEN j ->> '$.payload.invoice_id' END,
         'amount': CASE WHEN json_type(j, '$.payload.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(j ->> '$.payload.amount' AS DOUBLE) END,
         'status': CASE WHEN json_type(j, '$.payload.status') = 'VARCHAR' THEN j ->> '$.payload.status' END,
         'method': CASE WHEN json_type(j, '$.payload.method') = 'VARCHAR' THEN j ->> '$.payload.method' END,
         'reason': CASE WHEN json_type(j, '$.payload.reason') = 'VARCHAR' THEN j ->> '$.payload.reason' END,
         'resolution_minutes': CASE WHEN json_type(j, '$.payload.resolution_minutes') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.payload.resolution_minutes' AS BIGINT) END,
         'from_plan': CASE WHEN json_type(j, '$.payload.from_plan') = 'VARCHAR' THEN j ->> '$.payload.from_plan' END,
         'to_plan': CASE WHEN json_type(j, '$.payload.to_plan') = 'VARCHAR' THEN j ->> '$.payload.to_plan' END} END AS payload
FROM m
WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
