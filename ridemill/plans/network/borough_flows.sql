WITH flows AS (
    SELECT p.borough AS pickup_borough, d.borough AS dropoff_borough,
        count(*) FILTER (service = 'yellow') AS yellow,
        count(*) FILTER (service = 'green') AS green,
        count(*) FILTER (service = 'fhv') AS fhv,
        count(*) AS rides
    FROM trips
    JOIN zone_lookup AS p ON p.locationid = pickup_location_id
    JOIN zone_lookup AS d ON d.locationid = dropoff_location_id
    GROUP BY ALL
)
SELECT there.*, there.rides / sum(there.rides) OVER (PARTITION BY there.pickup_borough) AS share,
    coalesce(back.rides, 0) AS return_rides
FROM flows AS there
LEFT JOIN flows AS back
    ON back.pickup_borough IS NOT DISTINCT FROM there.dropoff_borough
    AND back.dropoff_borough IS NOT DISTINCT FROM there.pickup_borough
