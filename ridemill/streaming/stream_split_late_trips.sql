WITH arrivals AS (
    SELECT source_file, pickup_time, coalesce(arrived_at, 'infinity') AS arrival
    FROM metered_records
    LEFT JOIN bucket_files USING (source_file)
    WHERE service = 'yellow'
),
cutoffs AS (
    SELECT arrival, (
        SELECT max(pickup_time) - INTERVAL 7 DAY
        FROM arrivals AS earlier
        WHERE earlier.arrival < batch.arrival AND pickup_time <= earlier.arrival
    ) AS cutoff
    FROM (SELECT DISTINCT arrival FROM arrivals) AS batch
),
judged AS (
    SELECT source_file, cutoff,
        CASE WHEN pickup_time IS NULL THEN 'undated' WHEN pickup_time > arrival THEN 'future'
            WHEN pickup_time < cutoff THEN 'late' ELSE 'on_time' END AS verdict
    FROM arrivals
    JOIN cutoffs USING (arrival)
)
SELECT source_file, cutoff,
    count(*) FILTER (verdict = 'on_time') AS on_time,
    count(*) FILTER (verdict = 'late') AS late,
    count(*) FILTER (verdict = 'future') AS future,
    count(*) FILTER (verdict = 'undated') AS undated
FROM judged
GROUP BY ALL
