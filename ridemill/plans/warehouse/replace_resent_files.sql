WITH content AS (SELECT DISTINCT * FROM latest_yellow_records),
favourites AS (
    SELECT source_file, rate_code_id AS favourite
    FROM content
    WHERE rate_code_id IS NOT NULL
    GROUP BY source_file, rate_code_id
    QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY count(*) DESC, rate_code_id) = 1
)
SELECT content.* EXCLUDE (service, ehail_fee, trip_type, is_trip)
    REPLACE (coalesce(rate_code_id, favourite) AS rate_code_id)
FROM content
LEFT JOIN favourites USING (source_file)
WHERE is_trip
