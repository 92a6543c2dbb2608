WITH judged AS (
    SELECT service, source_file, copies,
        distance > 0 AS has_distance,
        has_distance AND fare > 0 AS has_fare,
        has_fare AND total_amount > 0 AS has_total,
        has_total AND improvement_surcharge > 0 AS has_surcharge,
        count(rate_code_id) OVER (PARTITION BY service, source_file) > 0 AS has_code,
        vendor_id IS NULL OR pickup_time IS NULL OR dropoff_time IS NULL OR passengers IS NULL
            OR store_and_fwd_flag IS NULL OR pickup_location_id IS NULL
            OR dropoff_location_id IS NULL OR payment_type IS NULL OR extra IS NULL
            OR mta_tax IS NULL OR tip IS NULL OR tolls_amount IS NULL
            OR congestion_surcharge IS NULL AS has_gap
    FROM (SELECT *, count(*) AS copies FROM metered_records GROUP BY ALL)
)
SELECT service, source_file, sum(copies)::BIGINT AS raw_rows, count(*) AS distinct_rows,
    count(*) FILTER (has_distance) AS with_distance,
    count(*) FILTER (has_fare) AS with_fare,
    count(*) FILTER (has_total) AS with_total,
    count(*) FILTER (has_surcharge) AS with_surcharge,
    count(*) FILTER (has_surcharge AND has_code AND NOT has_gap) AS complete_rows
FROM judged
GROUP BY ALL
