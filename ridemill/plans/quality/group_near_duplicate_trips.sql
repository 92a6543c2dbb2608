WITH attempts AS (
    SELECT struct_pack(service, vendor_id, pickup_location_id, dropoff_location_id, distance, fare)
            AS trip,
        pickup_time,
        pickup_time > lag(pickup_time) OVER (PARTITION BY trip ORDER BY pickup_time)
            + INTERVAL 60 SECOND AS after_pause
    FROM metered_trips
    WHERE pickup_time IS NOT NULL
),
chained AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY trip ORDER BY pickup_time) AS chain
    FROM attempts
)
SELECT unnest(trip), min(pickup_time) AS first_pickup, max(pickup_time) AS last_pickup,
    count(*) AS trips
FROM chained
GROUP BY trip, chain
HAVING count(*) > 1
