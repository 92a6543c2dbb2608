WITH changes (service, instant, change) AS (
    SELECT service, pickup_time, 1 FROM trips WHERE seconds > 0
    UNION ALL
    SELECT service, dropoff_time, -1 FROM trips WHERE seconds > 0
    UNION ALL
    SELECT service, midnight, 0 FROM service_days
),
levels AS (
    SELECT service, instant, sum(change) OVER (PARTITION BY service ORDER BY instant) AS under_way
    FROM changes
)
SELECT service, instant::DATE AS trip_date, under_way::BIGINT AS peak, instant AS peak_time
FROM levels
WHERE year(instant) = 2019
QUALIFY row_number() OVER (PARTITION BY service, trip_date ORDER BY under_way DESC, instant) = 1
