WITH ends (location_id, trip_date, arrivals) AS (
    SELECT pickup_location_id, pickup_time::DATE, -1 FROM trips
    UNION ALL
    SELECT dropoff_location_id, dropoff_time::DATE, 1 FROM trips
)
SELECT location_id, trip_date,
    count(*) FILTER (arrivals < 0) AS pickups,
    count(*) FILTER (arrivals > 0) AS dropoffs,
    sum(arrivals)::BIGINT AS net_arrivals,
    (sum(net_arrivals) OVER (PARTITION BY location_id ORDER BY trip_date))::BIGINT AS running_net
FROM ends
WHERE location_id IS NOT NULL AND trip_date IS NOT NULL
GROUP BY location_id, trip_date
