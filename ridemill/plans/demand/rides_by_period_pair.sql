SELECT service, pickup_period, dropoff_period, count(*) AS rides,
    rides / sum(rides) OVER (PARTITION BY service, pickup_period) AS share
FROM trips
GROUP BY service, pickup_period, dropoff_period
