-- Deliveries strictly after the default cutoff instant 2026-09-15T10:00:00Z.
SELECT seq, event_id, event_time, event_type, customer_id
FROM event_archive
WHERE event_time > TIMESTAMPTZ '2026-09-15 10:00:00+00'
