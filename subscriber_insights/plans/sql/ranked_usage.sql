-- Internet services by descending minutes (nulls last), then service (nulls last).
WITH u AS (
  SELECT customer.internet_service AS internet_service, avg(payload.data_gb) AS average_data_gb,
         CAST(sum(payload.minutes) AS BIGINT) AS minutes
  FROM event_archive WHERE event_type = 'usage' GROUP BY customer.internet_service
)
SELECT CAST(row_number() OVER (ORDER BY minutes DESC NULLS LAST, internet_service ASC NULLS LAST) AS INTEGER) AS place,
       internet_service, average_data_gb, minutes
FROM u
