WITH candidates (question, label, group_size) AS (
    SELECT 'season', calendar_season, count(*) FROM trips GROUP BY 2
    UNION ALL
    SELECT 'period', pickup_period, count(*) FROM trips GROUP BY 2
    UNION ALL
    SELECT 'weekday_number', (dayofweek(pickup_time) + 1)::TEXT, count(*) FROM trips GROUP BY 2
    UNION ALL
    SELECT 'weekday_name', day_of_week, count(*) FROM trips GROUP BY 2
    UNION ALL
    SELECT 'zone_name', zone_name, count(*) FROM zone_lookup GROUP BY 2
    UNION ALL
    SELECT 'service_zone', service_zone, count(*) FROM zone_lookup GROUP BY 2
),
periods AS (SELECT * FROM candidates WHERE question = 'period' AND label IS NOT NULL)
SELECT * FROM candidates
QUALIFY row_number() OVER (PARTITION BY question ORDER BY group_size DESC, label NULLS LAST) = 1
UNION ALL
SELECT 'period_with_ties',
    CASE lower(label) WHEN 'midnight' THEN 'Late Night' WHEN 'morning' THEN 'Morning'
        WHEN 'afternoon' THEN 'Afternoon' WHEN 'evening' THEN 'Evening' END,
    group_size
FROM periods
WHERE group_size = (SELECT max(group_size) FROM periods)
