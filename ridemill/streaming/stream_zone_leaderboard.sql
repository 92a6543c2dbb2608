SELECT pickup_location_id AS location_id, count(*) AS trips,
    coalesce(sum(total_amount), 0) AS paid,
    max(pickup_time) AS last_pickup,
    last(fare ORDER BY pickup_time, fare) FILTER (pickup_time IS NOT NULL) AS last_fare,
    (rank() OVER (ORDER BY round(paid, 2) DESC))::INT AS paid_rank
FROM metered_records
WHERE is_trip
GROUP BY location_id
