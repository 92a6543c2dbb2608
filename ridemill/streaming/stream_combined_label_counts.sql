SELECT question, label, count(*) AS rides, rides = max(rides) OVER (PARTITION BY question) AS is_top
FROM (
    SELECT unnest(['season', 'period', 'weekday']) AS question,
        unnest([calendar_season, calendar_period, day_of_week]) AS label
    FROM trips
    WHERE pickup_time IS NOT NULL
)
GROUP BY question, label
