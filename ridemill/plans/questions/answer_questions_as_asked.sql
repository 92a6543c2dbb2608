WITH named AS (SELECT * FROM trips LEFT JOIN zone_lookup ON locationid = pickup_location_id),
candidates (question, label, amount) AS (
    SELECT 'season', calendar_season, count(*) FROM named GROUP BY 2
    UNION ALL
    SELECT 'period', calendar_period, count(*) FROM named GROUP BY 2
    UNION ALL
    SELECT 'weekday', day_of_week, count(*) FROM named GROUP BY 2
    UNION ALL
    SELECT 'zone', zone_name, count(*) FROM named GROUP BY 2
    UNION ALL
    SELECT 'paid', zone_name, sum(total_amount::DECIMAL(30, 6))::DOUBLE FROM named GROUP BY 2
)
SELECT * FROM candidates
WHERE label IS NOT NULL AND amount IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY question ORDER BY amount DESC, label) = 1
