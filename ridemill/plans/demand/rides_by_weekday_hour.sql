WITH week AS (
    SELECT unnest(range(DATE '2019-01-06', DATE '2019-01-13', INTERVAL 1 HOUR)) AS slot
)
SELECT (dayofweek(slot) + 1)::INT AS weekday_number, hour(slot)::INT AS pickup_hour,
    dayname(slot) AS day_of_week,
    count(*) FILTER (service = 'yellow') AS yellow,
    count(*) FILTER (service = 'green') AS green,
    count(*) FILTER (service = 'fhv') AS fhv,
    count(service) AS rides,
    (sum(rides) OVER (PARTITION BY weekday_number))::BIGINT AS weekday_rides
FROM week
LEFT JOIN trips ON dayofweek(slot) = dayofweek(pickup_time) AND hour(slot) = hour(pickup_time)
GROUP BY slot
