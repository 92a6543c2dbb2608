SELECT service, source_file,
    CASE WHEN copy > 0 THEN 'repeat' WHEN distance > 0 THEN 'fare' ELSE 'distance' END AS reason,
    pickup_time, dropoff_time, pickup_location_id, distance, fare, total_amount
FROM (
    SELECT *, unnest(range(copies)) AS copy
    FROM (SELECT *, count(*) AS copies FROM records GROUP BY ALL)
)
WHERE copy > 0 OR NOT is_trip
