WITH tidied AS (
    SELECT nullif(upper(trim(dispatching_base_num, ' ')), '') AS base,
        nullif(upper(trim(affiliated_base_number, ' ')), '') AS affiliate,
        p.locationid IS NOT NULL AS has_pickup, d.locationid IS NOT NULL AS has_dropoff
    FROM trips
    LEFT JOIN zone_lookup AS p ON p.locationid = pickup_location_id
    LEFT JOIN zone_lookup AS d ON d.locationid = dropoff_location_id
    WHERE service = 'fhv'
)
SELECT base, count(*) AS trips,
    count(*) FILTER (NOT has_pickup) AS no_pickup_zone,
    count(*) FILTER (NOT has_dropoff) AS no_dropoff_zone,
    avg((has_pickup AND has_dropoff)::INT) AS located_share,
    count(DISTINCT affiliate) FILTER (affiliate IS DISTINCT FROM base) AS affiliates
FROM tidied
GROUP BY base
