SELECT arrival.service, arrival.dropoff_location_id AS location_id, arrival.dropoff_time,
    departure.pickup_time AS next_pickup_time,
    (epoch_us(departure.pickup_time) - epoch_us(arrival.dropoff_time)) / 1000000 AS wait_seconds
FROM metered_trips AS arrival
ASOF LEFT JOIN (SELECT * FROM metered_trips WHERE pickup_time IS NOT NULL) AS departure
    ON arrival.service = departure.service
    AND arrival.dropoff_location_id = departure.pickup_location_id
    AND arrival.dropoff_time < departure.pickup_time
WHERE arrival.dropoff_location_id IS NOT NULL AND arrival.dropoff_time IS NOT NULL
