WITH payments AS (
    SELECT borough, zone_name, total_amount::DECIMAL(30, 6) AS amount
    FROM metered_trips
    JOIN zone_lookup ON locationid = pickup_location_id
),
city AS (SELECT count(*) AS trips, coalesce(sum(amount), 0)::DOUBLE AS paid FROM payments),
boroughs AS (
    SELECT borough, count(*) AS trips, coalesce(sum(amount), 0)::DOUBLE AS paid
    FROM payments
    GROUP BY ALL
),
zones AS (
    SELECT borough, zone_name, count(*) AS trips, coalesce(sum(amount), 0)::DOUBLE AS paid
    FROM payments
    GROUP BY ALL
)
SELECT 'zone' AS area_level, zones.*, zones.paid / nullif(boroughs.paid, 0) AS share
FROM zones
JOIN boroughs ON zones.borough IS NOT DISTINCT FROM boroughs.borough
UNION ALL
SELECT 'borough', borough, NULL, trips, paid, paid / (SELECT nullif(paid, 0) FROM city)
FROM boroughs
UNION ALL
SELECT 'city', NULL, NULL, trips, paid, NULL FROM city
