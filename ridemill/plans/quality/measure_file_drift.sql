WITH counts AS (
    SELECT service, source_file, key AS trait, value, count(*) AS n
    FROM (
        SELECT service, source_file, unnest(map_entries(MAP {
            'pickup_hour': hour(pickup_time),
            'known_ends': list_count([pickup_location_id, dropoff_location_id]),
            'vendor_id': vendor_id,
            'rate_code_id': rate_code_id,
            'payment_type': payment_type,
            'distance_class': floor(log2(if(distance > 0, distance, NULL)))::BIGINT,
            'fare_class': floor(log2(if(fare > 0, fare, NULL)))::BIGINT,
            'congestion_charged': sign(congestion_surcharge)
        })[:if(service = 'fhv', 2, 8)], recursive := true)
        FROM records
    )
    GROUP BY ALL
),
compared AS (
    SELECT *, sum(n) OVER (PARTITION BY service, trait, source_file) AS raw_rows,
        n / raw_rows - (sum(n) OVER (PARTITION BY service, trait, value) - n)
            / nullif(sum(n) OVER (PARTITION BY service, trait) - raw_rows, 0) AS excess
    FROM counts
)
SELECT service, source_file, trait, raw_rows::BIGINT AS raw_rows, sum(greatest(excess, 0)) AS drift,
    first(value ORDER BY excess DESC, value NULLS FIRST) AS excess_value,
    max(excess) AS excess_share
FROM compared
WHERE excess IS NOT NULL
GROUP BY ALL
