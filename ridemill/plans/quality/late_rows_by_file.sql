WITH dated AS (
    SELECT service, source_file, pickup_time, arrived_at,
        date_trunc('month', pickup_time) AS pickup_month,
        try_cast(regexp_extract(source_file, '[0-9]{4}-(0[1-9]|1[012])') || '-01' AS DATE)
            AS file_month
    FROM records
    LEFT JOIN bucket_files USING (source_file)
)
SELECT service, source_file, file_month,
    count(*) FILTER (pickup_month < file_month) AS earlier,
    count(*) FILTER (pickup_month = file_month) AS in_month,
    count(*) FILTER (pickup_month > file_month) AS later,
    count(*) FILTER (pickup_month IS NULL OR file_month IS NULL) AS undated,
    max(arrived_at::DATE - pickup_time::DATE)::INT AS max_delay_days
FROM dated
GROUP BY ALL
