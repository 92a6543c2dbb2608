SELECT service, pickup_time, dropoff_time, pickup_location_id, dropoff_location_id,
    first_file, files, copies
FROM (
    SELECT * EXCLUDE (source_file), min(source_file) AS first_file,
        count(DISTINCT source_file) AS files, count(*) AS copies
    FROM records
    GROUP BY ALL
)
