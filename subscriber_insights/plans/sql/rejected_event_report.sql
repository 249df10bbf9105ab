-- Rejected raw messages counted by their first failing envelope check.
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
)
SELECT reason, count(*) AS messages FROM v WHERE NOT accepted GROUP BY reason
