SELECT time_bucket(INTERVAL 15 MINUTE, pickup_time) - to_minutes(earlier) AS window_start, borough,
    count(*) AS trips, coalesce(sum(total_amount), 0) AS paid
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM metered_records)
JOIN zone_lookup ON locationid = pickup_location_id
WHERE is_trip AND pickup_time IS NOT NULL
GROUP BY ALL
