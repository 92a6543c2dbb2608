WITH payments AS (
    SELECT pickup_location_id, total_amount FROM trips WHERE service = 'yellow'
    UNION ALL
    SELECT pickup_location_id, total_amount FROM trips WHERE service = 'yellow'
),
candidates (question, label, amount) AS (
    SELECT 'season', season, count(*) FROM trips GROUP BY season
    UNION ALL
    SELECT 'period', pickup_period, count(*) FROM trips GROUP BY pickup_period
    UNION ALL
    SELECT 'weekday', day_of_week, count(*) FROM trips GROUP BY day_of_week
    UNION ALL
    SELECT 'zone', zone_name, count(*) FROM zone_lookup GROUP BY zone_name
    UNION ALL
    SELECT 'paid', zone_name, sum(total_amount::DECIMAL(30, 6))::DOUBLE
    FROM payments
    JOIN zone_lookup ON locationid = pickup_location_id
    GROUP BY zone_name
)
SELECT * FROM candidates
QUALIFY row_number() OVER (PARTITION BY question ORDER BY amount DESC, label NULLS LAST) = 1
