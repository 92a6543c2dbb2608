SELECT service, year(pickup_time)::INT AS pickup_year, month(pickup_time)::INT AS pickup_month,
    pickup_time, dropoff_time,
    p.borough AS pickup_borough, p.zone_name AS pickup_zone,
    d.borough AS dropoff_borough, d.zone_name AS dropoff_zone,
    total_amount
FROM trips
LEFT JOIN zone_lookup AS p ON p.locationid = pickup_location_id
LEFT JOIN zone_lookup AS d ON d.locationid = dropoff_location_id
