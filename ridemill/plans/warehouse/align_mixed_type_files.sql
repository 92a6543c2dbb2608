WITH retyped AS (
    SELECT source_file, vendorid AS vendor_id,
        trim(tpep_pickup_datetime, ' ') AS pickup_time,
        trim(tpep_dropoff_datetime, ' ') AS dropoff_time,
        passenger_count::BIGINT AS passengers,
        if(isnan(trip_distance), NULL, trip_distance) AS distance,
        ratecodeid::BIGINT AS rate_code_id, store_and_fwd_flag,
        pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
        if(isnan(payment_type), NULL, payment_type) AS payment_type,
        if(isnan(fare_amount), NULL, fare_amount) AS fare,
        if(isnan(extra), NULL, extra) AS extra,
        if(isnan(mta_tax), NULL, mta_tax) AS mta_tax,
        if(isnan(tip_amount), NULL, tip_amount) AS tip,
        if(isnan(tolls_amount), NULL, tolls_amount) AS tolls_amount,
        if(isnan(improvement_surcharge), NULL, improvement_surcharge) AS improvement_surcharge,
        if(isnan(total_amount), NULL, total_amount) AS total_amount
    FROM yellow_retyped
)
SELECT * EXCLUDE (service, ehail_fee, trip_type, is_trip)
FROM metered_records
WHERE service = 'yellow'
UNION ALL BY NAME
SELECT * REPLACE (
    pickup_time::TIMESTAMP AS pickup_time,
    dropoff_time::TIMESTAMP AS dropoff_time,
    payment_type::BIGINT AS payment_type)
FROM retyped
-- A value converts if converting it back gives the same value.
WHERE payment_type IS NOT DISTINCT FROM try_cast(payment_type AS BIGINT)
    AND list_bool_and(list_transform([pickup_time, dropoff_time], lambda text:
        text IS NULL OR (length(text) = 19 AND text >= '0001'
            AND replace(text, 'T', ' ') IS NOT DISTINCT FROM try_cast(text AS TIMESTAMP)::TEXT)))
