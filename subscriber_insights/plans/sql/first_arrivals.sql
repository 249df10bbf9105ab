-- One row per event id: the whole delivery with the lowest seq.
SELECT seq, event_id, event_time, event_type, customer_id, customer, payload
FROM event_archive
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
