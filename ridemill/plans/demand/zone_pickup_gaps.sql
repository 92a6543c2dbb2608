WITH instants AS (
    SELECT pickup_location_id AS location_id, pickup_time, count(*) AS n,
        (epoch_us(lead(pickup_time) OVER (PARTITION BY location_id ORDER BY pickup_time))
            - epoch_us(pickup_time)) / 1000000 AS gap
    FROM trips
    WHERE year(pickup_time) = 2019 AND location_id IS NOT NULL
    GROUP BY location_id, pickup_time
)
SELECT location_id, sum(n)::BIGINT AS pickups, count(gap) AS gaps,
    count(*) FILTER (gap > 3600) AS gaps_over_hour,
    max(gap) AS longest_seconds,
    first(pickup_time ORDER BY gap DESC, pickup_time) FILTER (gap IS NOT NULL) AS longest_from
FROM instants
GROUP BY ALL
