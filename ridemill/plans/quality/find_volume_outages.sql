WITH days AS (
    SELECT d.service, midnight::DATE AS pickup_date, count(t.service) AS rides,
        median(rides) OVER (PARTITION BY d.service, dayofweek(pickup_date)) AS typical
    FROM service_days AS d
    LEFT JOIN trips AS t ON t.service = d.service AND pickup_time::DATE = midnight::DATE
    GROUP BY d.service, pickup_date
),
levels AS (
    SELECT *, coalesce((
        SELECT median(other.rides) FROM days AS other
        WHERE other.service = days.service AND other.rides >= other.typical / 2
            AND other.pickup_date - days.pickup_date IN (-28, -21, -14, -7, 0, 7, 14, 21, 28)
    ), typical) AS usual
    FROM days
),
runs AS (
    SELECT *, rides < usual / 2 AS is_short,
        count(*) FILTER (usual > 0 AND NOT is_short)
            OVER (PARTITION BY service ORDER BY pickup_date) AS run,
        sum(rides) OVER (PARTITION BY pickup_date) - rides AS other_rides,
        sum(usual) OVER (PARTITION BY pickup_date) - usual AS other_usual
    FROM levels
)
SELECT service, min(pickup_date) AS first_date, max(pickup_date) AS last_date,
    sum(rides)::BIGINT AS rides, sum(usual) AS usual_rides,
    sum(other_rides) / nullif(sum(other_usual), 0) AS others_share
FROM runs
WHERE is_short
GROUP BY service, run
HAVING sum(usual - rides) > 3 * sqrt(sum(usual))
