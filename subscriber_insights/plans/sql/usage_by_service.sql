-- Mean GB per usage row and total minutes per internet service (null is its own group).
SELECT customer.internet_service AS internet_service,
       avg(payload.data_gb) AS average_data_gb,
       CAST(sum(payload.minutes) AS BIGINT) AS minutes
FROM event_archive
WHERE event_type = 'usage'
GROUP BY customer.internet_service
