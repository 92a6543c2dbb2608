WITH respelt AS (
    SELECT CASE lower(pickup_period) WHEN 'midnight' THEN 'Late Night' WHEN 'morning' THEN 'Morning'
        WHEN 'afternoon' THEN 'Afternoon' WHEN 'evening' THEN 'Evening' END AS period
    FROM trips
    WHERE pickup_period IS NOT NULL
)
SELECT period AS pickup_period, count(*) AS rides, rides = max(rides) OVER () AS is_top
FROM respelt
GROUP BY period
