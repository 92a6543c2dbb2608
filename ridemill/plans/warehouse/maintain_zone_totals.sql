SELECT pickup_location_id AS location_id,
    count(*) FILTER (state = 'before') AS trips_before,
    count(*) FILTER (state = 'after') AS trips_after,
    coalesce(sum(total_amount) FILTER (state = 'before'), 0) AS paid_before,
    coalesce(sum(total_amount) FILTER (state = 'after'), 0) AS paid_after
FROM (
    SELECT 'before' AS state, * FROM trips WHERE service = 'yellow'
    UNION ALL BY NAME
    SELECT DISTINCT 'after' AS state, * FROM latest_yellow_records WHERE is_trip
)
GROUP BY ALL
