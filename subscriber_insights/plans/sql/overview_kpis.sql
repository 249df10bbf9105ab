-- Customers seen, events processed and open failed-payment alerts.
SELECT (SELECT count(*) FROM operations_state) AS customers,
       (SELECT CAST(coalesce(sum(events_processed), 0) AS BIGINT) FROM operations_state) AS events,
       (SELECT count(*) FROM alert_state WHERE NOT resolved) AS failed_payments
