-- What the statements beside the jobs share. A record is a raw row, renamed and with null for NaN.
-- A trip is a record that a load keeps, with every kind of label.
WITH yellow_versions AS (
    SELECT *, NULL::TIMESTAMP AS delivered_at FROM yellow_trips
    UNION ALL BY NAME
    SELECT * FROM yellow_resent
),
metered_rows AS (
    SELECT 'yellow' AS service,
        * RENAME (tpep_pickup_datetime AS pickup_time, tpep_dropoff_datetime AS dropoff_time)
    FROM yellow_versions
    UNION ALL BY NAME
    SELECT 'green' AS service,
        * RENAME (lpep_pickup_datetime AS pickup_time, lpep_dropoff_datetime AS dropoff_time)
    FROM green_trips
),
delivered_records AS (
    SELECT service, source_file, delivered_at,
        vendorid AS vendor_id, pickup_time, dropoff_time,
        if(isnan(passenger_count), NULL, passenger_count)::BIGINT AS passengers,
        if(isnan(trip_distance), NULL, trip_distance) AS distance,
        if(isnan(ratecodeid), NULL, ratecodeid)::BIGINT AS rate_code_id,
        store_and_fwd_flag,
        pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id, payment_type,
        if(isnan(fare_amount), NULL, fare_amount) AS fare,
        if(isnan(extra), NULL, extra) AS extra,
        if(isnan(mta_tax), NULL, mta_tax) AS mta_tax,
        if(isnan(tip_amount), NULL, tip_amount) AS tip,
        if(isnan(tolls_amount), NULL, tolls_amount) AS tolls_amount,
        if(isnan(improvement_surcharge), NULL, improvement_surcharge) AS improvement_surcharge,
        if(isnan(total_amount), NULL, total_amount) AS total_amount,
        if(isnan(congestion_surcharge), NULL, congestion_surcharge) AS congestion_surcharge,
        if(isnan(ehail_fee), NULL, ehail_fee) AS ehail_fee,
        if(isnan(trip_type), NULL, trip_type) AS trip_type,
        coalesce(distance > 0 AND fare > 0, false) AS is_trip
    FROM metered_rows
),
metered_records AS (
    SELECT * EXCLUDE (delivered_at) FROM delivered_records WHERE delivered_at IS NULL
),
latest_yellow_records AS (
    SELECT * FROM delivered_records WHERE service = 'yellow'
    QUALIFY delivered_at IS NOT DISTINCT FROM max(delivered_at) OVER (PARTITION BY source_file)
),
fhv_records AS (
    SELECT 'fhv' AS service, source_file, dispatching_base_num,
        pickup_datetime AS pickup_time, dropoff_datetime AS dropoff_time,
        pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
        if(isnan(sr_flag), NULL, sr_flag) AS sr_flag, affiliated_base_number, true AS is_trip
    FROM fhv_trips
),
records AS (SELECT * FROM metered_records UNION ALL BY NAME SELECT * FROM fhv_records),
season_windows (opens, closes, metered_label, fhv_label) AS (
    VALUES (TIMESTAMP '2019-01-01', TIMESTAMP '2019-02-28', 'winter', 'Winter'),
        (TIMESTAMP '2019-03-01', TIMESTAMP '2019-05-31', 'spring', 'Summer'),
        (TIMESTAMP '2019-06-01', TIMESTAMP '2019-08-31', 'summer', NULL),
        (TIMESTAMP '2019-09-01', TIMESTAMP '2019-11-30', 'autumn', NULL),
        (TIMESTAMP '2019-12-01', TIMESTAMP '2019-12-31', 'winter', NULL)
),
hour_labels AS (
    SELECT h,
        CASE WHEN h < 6 THEN 'midnight' WHEN h < 12 THEN 'morning'
            WHEN h < 18 THEN 'afternoon' ELSE 'evening' END AS metered_label,
        CASE WHEN h < 4 THEN 'Late Night' WHEN h < 11 THEN 'Morning'
            WHEN h < 16 THEN 'Afternoon' WHEN h < 23 THEN 'Evening' END AS fhv_label
    FROM range(24) AS hours (h)
),
trips AS (
    SELECT kept.*,
        if(service = 'fhv', coalesce(w.fhv_label, 'Other'), coalesce(w.metered_label, '0'))
            AS season,
        if(service = 'fhv', p.fhv_label, coalesce(p.metered_label, '0')) AS pickup_period,
        if(service = 'fhv', d.fhv_label, coalesce(d.metered_label, '0')) AS dropoff_period,
        dayname(pickup_time) AS day_of_week,
        ['Winter', 'Spring', 'Summer', 'Autumn'][month(pickup_time) % 12 // 3 + 1]
            AS calendar_season,
        p.metered_label AS calendar_period,
        (epoch_us(dropoff_time) - epoch_us(pickup_time)) / 1000000 AS seconds
    FROM (SELECT DISTINCT * FROM records WHERE is_trip) AS kept
    LEFT JOIN season_windows AS w
        ON pickup_time BETWEEN opens AND closes AND dropoff_time BETWEEN opens AND closes
    LEFT JOIN hour_labels AS p ON p.h = hour(pickup_time)
    LEFT JOIN hour_labels AS d ON d.h = hour(dropoff_time)
),
metered_trips AS (SELECT * FROM trips WHERE service != 'fhv'),
metered_tables AS (
    SELECT service, vendor_id, pickup_time, dropoff_time, passengers, distance,
        coalesce(rate_code_id, favourite) AS rate_code_id,
        store_and_fwd_flag, pickup_location_id, dropoff_location_id, payment_type, fare, extra,
        mta_tax, tip, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
        season, pickup_period, dropoff_period, day_of_week
    FROM metered_trips
    LEFT JOIN (
        SELECT service, source_file, rate_code_id AS favourite
        FROM (SELECT DISTINCT * FROM metered_records WHERE rate_code_id IS NOT NULL)
        GROUP BY service, source_file, rate_code_id
        QUALIFY 1 = row_number() OVER (
            PARTITION BY service, source_file ORDER BY count(*) DESC, rate_code_id)
    ) USING (service, source_file)
),
-- Trips between two different listed locations.
crossings AS (
    SELECT pickup_location_id AS src, dropoff_location_id AS dst, seconds
    FROM trips
    WHERE src != dst
        AND src IN (SELECT locationid FROM zone_lookup)
        AND dst IN (SELECT locationid FROM zone_lookup)
),
service_days AS (
    SELECT service, unnest(generate_series(DATE '2019-01-01', DATE '2019-12-31', INTERVAL 1 DAY))
        AS midnight
    FROM (VALUES ('yellow'), ('green'), ('fhv')) AS services (service)
),
zone_fields AS (
    SELECT line_no, unnest(regexp_extract(
        regexp_replace(line_text, '\r$', '') || ',',
        '^' || repeat('("(?:[^"]|"")*"|[^",]*),', 4) || '$',
        ['locationid', 'borough', 'zone_name', 'service_zone']))
    FROM zone_csv_lines
),
zone_edition AS (
    SELECT locationid::BIGINT AS locationid, borough, zone_name, service_zone
    FROM (
        SELECT line_no, nullif(
            replace(regexp_replace(COLUMNS(* EXCLUDE (line_no)), '(?s)^"(.*)"$', '\1'), '""', '"'),
            '')
        FROM zone_fields
    )
    WHERE regexp_full_match(locationid, '[0-9]{1,18}')
    QUALIFY line_no = max(line_no) OVER (PARTITION BY locationid::BIGINT)
)
