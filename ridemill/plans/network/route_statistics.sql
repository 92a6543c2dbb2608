WITH routes AS (
    SELECT pickup_location_id, dropoff_location_id, count(*) AS trips,
        count(*) FILTER (seconds > 0) AS timed_trips,
        list(seconds ORDER BY seconds) FILTER (seconds > 0) AS durations,
        avg(distance) AS mean_distance, avg(fare) AS mean_fare
    FROM trips
    WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
    GROUP BY ALL
)
SELECT pickup_location_id, dropoff_location_id, trips, timed_trips,
    durations[(timed_trips + 1) // 2] AS median_seconds,
    durations[(9 * timed_trips + 9) // 10] AS p90_seconds,
    mean_distance, mean_fare
FROM routes
