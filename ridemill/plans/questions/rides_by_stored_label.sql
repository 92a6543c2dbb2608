SELECT question, label, count(*) AS rides,
    rides / sum(rides) OVER (PARTITION BY question) AS share,
    (rank() OVER (PARTITION BY question ORDER BY rides DESC))::INT AS rides_rank
FROM (
    SELECT unnest(['season', 'period', 'weekday']) AS question,
        unnest([season, pickup_period, day_of_week]) AS label
    FROM trips
)
GROUP BY question, label
