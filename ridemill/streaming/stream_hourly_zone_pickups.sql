SELECT date_trunc('hour', pickup_time) AS hour_start, pickup_location_id AS location_id,
    count(*) FILTER (service = 'yellow') AS yellow,
    count(*) FILTER (service = 'green') AS green,
    count(*) FILTER (service = 'fhv') AS fhv
FROM records
WHERE is_trip AND pickup_time IS NOT NULL
GROUP BY ALL
