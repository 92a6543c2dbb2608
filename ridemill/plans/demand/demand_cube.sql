WITH labelled AS (
    SELECT service, coalesce(calendar_season, 'unknown') AS season,
        coalesce(calendar_period, 'unknown') AS pickup_period,
        coalesce(day_of_week, 'unknown') AS day_of_week
    FROM trips
)
SELECT coalesce(COLUMNS(*), 'all'), count(*) AS rides
FROM labelled
GROUP BY CUBE (service, season, pickup_period, day_of_week)
HAVING rides > 0
