-- Disagreements of archive, ledger and alerts, one row per event id and issue.
WITH u AS (
  SELECT event_id, seq, customer_id,
         event_type = 'payment' AND coalesce(payload.status = 'failed', false) AS failed,
         event_id IN (SELECT event_id FROM processed_ledger) AS applied
  FROM event_archive
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
)
SELECT event_id, 'skipped' AS issue, customer_id FROM u
WHERE NOT applied AND EXISTS (SELECT 1 FROM u v WHERE v.customer_id = u.customer_id AND v.applied AND v.seq > u.seq)
UNION ALL
SELECT DISTINCT event_id, 'not_archived', (SELECT min(customer_id) FROM alert_state a WHERE a.event_id = l.event_id)
FROM processed_ledger l WHERE event_id NOT IN (SELECT event_id FROM u)
UNION ALL
SELECT event_id, 'alert_missing', customer_id FROM u
WHERE failed AND applied AND event_id NOT IN (SELECT event_id FROM alert_state)
UNION ALL
SELECT a.event_id, 'alert_unfounded', coalesce(min(u.customer_id), min(a.customer_id))
FROM alert_state a LEFT JOIN u USING (event_id)
WHERE NOT coalesce(u.failed, false)
GROUP BY a.event_id
