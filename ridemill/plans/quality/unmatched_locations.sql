WITH mentions (location_id, role, paid) AS (
    SELECT pickup_location_id, 'pickup', total_amount FROM trips
    UNION ALL
    SELECT dropoff_location_id, 'dropoff', NULL FROM trips
    UNION ALL
    SELECT locationid, 'listed', NULL FROM zone_lookup
)
SELECT location_id,
    CASE WHEN location_id IS NULL THEN 'missing'
        WHEN NOT bool_or(role = 'listed') THEN 'unlisted'
        WHEN NOT bool_or(role = 'pickup') THEN 'no_pickups' END AS problem,
    count(*) FILTER (role = 'pickup') AS pickups,
    count(*) FILTER (role = 'dropoff') AS dropoffs,
    coalesce(sum(paid), 0) AS lost_paid
FROM mentions
GROUP BY location_id
HAVING problem IS NOT NULL
