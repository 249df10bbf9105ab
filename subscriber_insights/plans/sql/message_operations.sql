-- Per-customer summary from raw messages: ingest, first arrival per normalised id, summary.
WITH e AS (
  WITH v AS (
    WITH m AS (
      SELECT seq, CASE WHEN json_valid(body) THEN body END AS j FROM event_messages
    ), t AS (
      SELECT seq, j,
             j IS NOT NULL AND json_type(j) = 'OBJECT' AS ok_body,
             json_type(j, '$.event_id') AS id_t, j ->> '$.event_id' AS id_s,
             json_type(j, '$.event_time') AS time_t, j ->> '$.event_time' AS time_s,
             json_type(j, '$.event_type') AS type_t, j ->> '$.event_type' AS type_s,
             json_type(j, '$.customer_id') AS cid_t, j ->> '$.customer_id' AS cid_s,
             json_type(j, '$.customer') AS cust_t,
             json_type(j, '$.payload') AS payload_t
      FROM m
    ), c AS (
      SELECT seq,
             ok_body,
             coalesce((id_t = 'VARCHAR' AND regexp_full_match(replace(trim(replace(replace(id_s, 'urn:', ''), 'uuid:', ''), '{}'), '-', ''), '[0-9a-fA-F]{32}')) OR (id_t IN ('BIGINT', 'UBIGINT') AND TRY_CAST(id_s AS UBIGINT) IS NOT NULL), false) AS ok_id,
             coalesce(time_t = 'VARCHAR'
                 AND regexp_full_match(time_s, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2})?(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
                 AND TRY_CAST(CASE WHEN regexp_matches(time_s, '(Z|[+-]\d{2}:\d{2})$') THEN time_s ELSE time_s || 'Z' END AS TIMESTAMPTZ) IS NOT NULL, false) AS ok_time,
             coalesce(type_t = 'VARCHAR' AND type_s IN ('usage', 'invoice', 'payment', 'support_call', 'plan_change'), false) AS ok_type,
             coalesce((cid_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(cid_s AS DOUBLE) >= 1 AND TRY_CAST(cid_s AS DOUBLE) = floor(TRY_CAST(cid_s AS DOUBLE)) AND TRY_CAST(cid_s AS DOUBLE) < 9.3e18)
                 OR (cid_t = 'VARCHAR' AND regexp_full_match(cid_s, '[0-9]+') AND TRY_CAST(cid_s AS BIGINT) >= 1), false) AS ok_cid,
             coalesce(cust_t = 'OBJECT'
                 AND json_type(j, '$.customer.contract_type') IS NOT NULL
                 AND json_type(j, '$.customer.internet_service') IS NOT NULL
                 AND json_type(j, '$.customer.payment_method') IS NOT NULL
                 AND json_type(j, '$.customer.tenure_months') IS NOT NULL, false) AS ok_customer,
             coalesce(payload_t = 'OBJECT', false) AS ok_payload
      FROM t
    )
    SELECT seq,
           ok_body AND ok_id AND ok_time AND ok_type AND ok_cid AND ok_customer AND ok_payload AS accepted,
           CASE WHEN NOT ok_body THEN 'body'
                WHEN NOT ok_id THEN 'event_id'
                WHEN NOT ok_time THEN 'event_time'
                WHEN NOT ok_type THEN 'event_type'
                WHEN NOT ok_cid THEN 'customer_id'
                WHEN NOT ok_customer THEN 'customer'
                WHEN NOT ok_payload THEN 'payload' END AS reason
    FROM c
  ), m AS (
    SELECT seq, CASE WHEN json_valid(body) THEN body END AS j FROM event_messages
  )
  SELECT m.seq,
         CAST(TRY_CAST(j ->> '$.customer_id' AS BIGINT) AS VARCHAR) AS key,
         regexp_replace(CASE WHEN json_type(j, '$.event_id') = 'VARCHAR'
           THEN lower(replace(trim(replace(replace(j ->> '$.event_id', 'urn:', ''), 'uuid:', ''), '{}'), '-', ''))
           ELSE lpad(lower(to_hex(TRY_CAST(j ->> '$.event_id' AS UBIGINT))), 32, '0') END,
           '(.{8})(.{4})(.{4})(.{4})(.{12})', '\1-\2-\3-\4-\5') AS event_id,
         TRY_CAST(CASE WHEN regexp_matches(j ->> '$.event_time', '(Z|[+-]\d{2}:\d{2})$') THEN j ->> '$.event_time' ELSE (j ->> '$.event_time') || 'Z' END AS TIMESTAMPTZ) AS event_time,
         j ->> '$.event_type' AS event_type,
         TRY_CAST(j ->> '$.customer_id' AS BIGINT) AS customer_id,
         {'contract_type': CASE WHEN json_type(j, '$.customer.contract_type') = 'VARCHAR' THEN j ->> '$.customer.contract_type' END,
           'internet_service': CASE WHEN json_type(j, '$.customer.internet_service') = 'VARCHAR' THEN j ->> '$.customer.internet_service' END,
           'payment_method': CASE WHEN json_type(j, '$.customer.payment_method') = 'VARCHAR' THEN j ->> '$.customer.payment_method' END,
           'tenure_months': CASE WHEN json_type(j, '$.customer.tenure_months') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.customer.tenure_months' AS BIGINT) END} AS customer,
         {'data_gb': CASE WHEN json_type(j, '$.payload.data_gb') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(j ->> '$.payload.data_gb' AS DOUBLE) END,
           'minutes': CASE WHEN json_type(j, '$.payload.minutes') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.payload.minutes' AS BIGINT) END,
           'invoice_id': CASE WHEN json_type(j, '$.payload.invoice_id') = 'VARCHAR' THEN j ->> '$.payload.invoice_id' END,
           'amount': CASE WHEN json_type(j, '$.payload.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(j ->> '$.payload.amount' AS DOUBLE) END,
           'status': CASE WHEN json_type(j, '$.payload.status') = 'VARCHAR' THEN j ->> '$.payload.status' END,
           'method': CASE WHEN json_type(j, '$.payload.method') = 'VARCHAR' THEN j ->> '$.payload.method' END,
           'reason': CASE WHEN json_type(j, '$.payload.reason') = 'VARCHAR' THEN j ->> '$.payload.reason' END,
           'resolution_minutes': CASE WHEN json_type(j, '$.payload.resolution_minutes') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.payload.resolution_minutes' AS BIGINT) END,
           'from_plan': CASE WHEN json_type(j, '$.payload.from_plan') = 'VARCHAR' THEN j ->> '$.payload.from_plan' END,
           'to_plan': CASE WHEN json_type(j, '$.payload.to_plan') = 'VARCHAR' THEN j ->> '$.payload.to_plan' END} AS payload
  FROM m JOIN v ON v.seq = m.seq
  WHERE v.accepted
), u AS (
  SELECT *, coalesce(event_type = 'payment' AND payload.status = 'failed', false) AS failed
  FROM e
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
)
SELECT customer_id,
       arg_max(event_time, seq) AS last_event_time,
       arg_max(event_type, seq) AS last_event_type,
       arg_max(payload.status, seq) FILTER (WHERE payload.status IS NOT NULL) AS payment_status,
       CAST(round(arg_max(payload.amount, seq) FILTER (WHERE payload.amount IS NOT NULL)) AS DECIMAL(10,0)) AS payment_amount,
       CAST(count(*) FILTER (WHERE failed) AS INTEGER) AS failed_payments,
       CASE WHEN count(*) FILTER (WHERE failed) >= 2 OR arg_max(failed, seq) THEN 'high' ELSE 'normal' END AS alert_level,
       count(*) AS events_processed
FROM u
GROUP BY customer_id
