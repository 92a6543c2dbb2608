WITH pickups AS (
    SELECT pickup_location_id AS location_id, pickup_time, total_amount,
        pickup_time > lag(pickup_time) OVER (PARTITION BY location_id ORDER BY pickup_time)
            + INTERVAL 15 MINUTE AS after_pause
    FROM metered_records
    WHERE service = 'yellow' AND is_trip AND location_id IS NOT NULL AND pickup_time IS NOT NULL
),
numbered AS (
    SELECT *,
        count(*) FILTER (after_pause) OVER (PARTITION BY location_id ORDER BY pickup_time) AS spell
    FROM pickups
)
SELECT location_id, min(pickup_time) AS first_pickup, max(pickup_time) AS last_pickup,
    count(*) AS trips, coalesce(sum(total_amount), 0) AS paid
FROM numbered
GROUP BY location_id, spell
