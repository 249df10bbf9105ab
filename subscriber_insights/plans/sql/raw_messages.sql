-- Every raw message unparsed, as (seq, key, value).
SELECT seq, msg_key AS key, body AS value FROM event_messages
