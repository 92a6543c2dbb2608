WITH days AS (
    SELECT d.service, midnight::DATE AS pickup_date, count(t.service) AS rides
    FROM service_days AS d
    LEFT JOIN trips AS t ON t.service = d.service AND pickup_time::DATE = midnight::DATE
    GROUP BY ALL
)
SELECT *, avg(rides) OVER (so_far ROWS 6 PRECEDING) AS mean_7_days,
    rides - lag(rides, 7) OVER so_far AS week_change,
    (sum(rides) OVER so_far)::BIGINT AS year_to_date
FROM days
WINDOW so_far AS (PARTITION BY service ORDER BY pickup_date)
