SELECT calendar_season AS season, calendar_period AS pickup_period, zone_name, count(*) AS rides,
    (rank() OVER (PARTITION BY calendar_season, calendar_period ORDER BY rides DESC))::INT
        AS rides_rank
FROM trips
JOIN zone_lookup ON locationid = pickup_location_id
WHERE pickup_time IS NOT NULL
GROUP BY calendar_season, calendar_period, zone_name
QUALIFY rides_rank <= 3
