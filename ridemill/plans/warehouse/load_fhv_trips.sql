SELECT pickup_time, dropoff_time, pickup_location_id, dropoff_location_id,
    season, pickup_period, dropoff_period, day_of_week
FROM trips
WHERE service = 'fhv'
