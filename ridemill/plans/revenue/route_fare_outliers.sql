WITH routes AS (
    SELECT pickup_location_id, dropoff_location_id,
        list(fare ORDER BY fare)[(count(*) + 3) // 4] AS q1,
        list(fare ORDER BY fare)[(3 * count(*) + 3) // 4] AS q3,
        3 * (round(q3 * 100) - round(q1 * 100)) AS reach
    FROM metered_trips
    GROUP BY pickup_location_id, dropoff_location_id
    HAVING count(*) >= 5
)
SELECT service, pickup_time, pickup_location_id, dropoff_location_id, fare, q1, q3,
    CASE WHEN round(q1 * 100) - round(fare * 100) > reach THEN 'low'
        WHEN round(fare * 100) - round(q3 * 100) > reach THEN 'high' END AS side
FROM metered_trips
JOIN routes USING (pickup_location_id, dropoff_location_id)
WHERE side IS NOT NULL
