-- Usage by internet service over unique events.
WITH u AS (
  SELECT * FROM event_archive
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
)
SELECT customer.internet_service AS internet_service,
       avg(payload.data_gb) AS average_data_gb,
       CAST(sum(payload.minutes) AS BIGINT) AS minutes
FROM u WHERE event_type = 'usage'
GROUP BY customer.internet_service
