SELECT service, source_file, count(*) AS trips,
    count(*) FILTER (seconds IS NULL) AS missing_time,
    count(*) FILTER (seconds <= 0) AS no_duration,
    count(*) FILTER (seconds > 6 * 3600) AS too_long,
    count(*) FILTER (year(pickup_time) != 2019) AS other_year,
    count(*) FILTER (microsecond(pickup_time) = 0 AND microsecond(dropoff_time) = 0)
        AS whole_minutes
FROM trips
GROUP BY ALL
