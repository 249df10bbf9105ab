-- Customers with a summary row.
SELECT count(*) AS customers FROM operations_state
