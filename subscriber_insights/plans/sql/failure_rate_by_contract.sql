-- Payment failure rate per contract type of the paying customer.
SELECT customer.contract_type AS contract_type, count(*) AS payments,
       count(*) FILTER (WHERE payload.status = 'failed') AS failed_payments,
       (count(*) FILTER (WHERE payload.status = 'failed')) / count(*) AS failure_rate
FROM event_archive
WHERE event_type = 'payment'
GROUP BY customer.contract_type
