WITH windows AS (
    SELECT pickup_location_id AS location_id, pickup_time,
        count(*) OVER (PARTITION BY location_id ORDER BY epoch_us(pickup_time)
            RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS in_window,
        count(*) OVER (PARTITION BY location_id, date_trunc('hour', pickup_time)) AS in_hour
    FROM trips
    WHERE location_id IS NOT NULL AND pickup_time IS NOT NULL
)
SELECT location_id, first(pickup_time ORDER BY in_window DESC, pickup_time) AS window_start,
    max(in_window) AS pickups, max(in_hour) AS clock_hour_pickups
FROM windows
GROUP BY ALL
