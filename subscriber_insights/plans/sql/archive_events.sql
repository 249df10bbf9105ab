-- Every delivery with the zero-padded UTC date parts of its event time.
SELECT seq, event_id, event_time, event_type, customer_id, customer, payload,
       strftime(timezone('UTC', event_time), '%Y') AS year,
       strftime(timezone('UTC', event_time), '%m') AS month,
       strftime(timezone('UTC', event_time), '%d') AS day
FROM event_archive
