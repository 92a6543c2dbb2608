WITH different AS (SELECT DISTINCT * FROM metered_records),
leading_codes AS (
    SELECT service, source_file, rate_code_id, count(*) AS n
    FROM different
    WHERE rate_code_id IS NOT NULL
    GROUP BY service, source_file, rate_code_id
    QUALIFY n = max(n) OVER (PARTITION BY service, source_file)
),
fills AS (
    SELECT service, source_file, min(rate_code_id) AS fill_code, n, count(*) AS ties
    FROM leading_codes
    GROUP BY ALL
)
SELECT service, source_file, count(*) AS distinct_rows,
    count(*) FILTER (rate_code_id IS NULL) AS missing_codes,
    fill_code, coalesce(n, 0) AS fill_code_rows, coalesce(ties, 0) AS tied_codes,
    count(fill_code) FILTER (rate_code_id IS NULL AND is_trip) AS filled_trips
FROM different
LEFT JOIN fills USING (service, source_file)
GROUP BY ALL
