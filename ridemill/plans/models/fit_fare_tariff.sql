WITH ordinary AS (
    SELECT service, month(pickup_time)::INT AS pickup_month, distance, seconds / 60 AS minutes, fare
    FROM metered_trips
    WHERE rate_code_id = 1 AND year(pickup_time) = 2019 AND seconds BETWEEN 60 AND 10800
        AND distance <= 100 AND fare <= 300
),
-- The price per minute is the slope over that part of the minutes which distance does not explain.
delays AS (
    SELECT *, minutes - distance * regr_slope(minutes, distance) OVER same_month AS delay
    FROM ordinary
    WINDOW same_month AS (PARTITION BY service, pickup_month)
),
timed AS (
    SELECT *, if(regr_r2(minutes, distance) OVER same_month < 1 - 1e-12,
        regr_slope(fare, if(isnan(delay), NULL, delay)) OVER same_month, NULL) AS per_minute
    FROM delays
    WINDOW same_month AS (PARTITION BY service, pickup_month)
),
fitted AS (
    SELECT *, regr_intercept(fare - per_minute * minutes, distance) OVER same_month AS base_fare,
        regr_slope(fare - per_minute * minutes, distance) OVER same_month AS per_mile
    FROM timed
    WINDOW same_month AS (PARTITION BY service, pickup_month)
)
SELECT service, pickup_month, count(*) AS trips, base_fare, per_mile, per_minute,
    sqrt(avg((fare - base_fare - per_mile * distance - per_minute * minutes) ** 2)) AS rmse
FROM fitted
GROUP BY ALL
HAVING count(*) >= 10
