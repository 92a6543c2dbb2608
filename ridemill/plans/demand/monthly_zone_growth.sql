WITH months AS (
    SELECT locationid, pickup_month::INT AS pickup_month, count(service) AS rides,
        (rank() OVER (PARTITION BY pickup_month ORDER BY rides DESC))::INT AS rides_rank
    FROM (SELECT locationid, unnest(range(1, 13)) AS pickup_month FROM zone_lookup)
    LEFT JOIN trips ON pickup_location_id = locationid
        AND year(pickup_time) = 2019 AND month(pickup_time) = pickup_month
    GROUP BY locationid, pickup_month
)
SELECT locationid, pickup_month, rides,
    rides / nullif(lag(rides) OVER history, 0) - 1 AS growth,
    rides_rank, lag(rides_rank) OVER history - rides_rank AS rank_gain
FROM months
WINDOW history AS (PARTITION BY locationid ORDER BY pickup_month)
