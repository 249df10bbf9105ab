-- Unresolved alerts.
SELECT count(*) AS failed_payments FROM alert_state WHERE NOT resolved
