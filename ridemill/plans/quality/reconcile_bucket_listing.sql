WITH files AS (
    SELECT source_file, count(*) AS raw_rows
    FROM (SELECT source_file FROM records UNION ALL SELECT source_file FROM yellow_retyped)
    GROUP BY ALL
),
listed AS (
    SELECT *, source_file LIKE 'yellow/2019%' OR source_file LIKE 'green/2019%'
        OR source_file LIKE 'fhv/2019%' AS expected
    FROM bucket_files
)
SELECT source_file, arrived_at, coalesce(raw_rows, 0) AS raw_rows,
    CASE WHEN expected AND files.raw_rows > 0 THEN 'ok' WHEN expected THEN 'no_rows'
        ELSE 'unexpected' END AS status
FROM listed
FULL JOIN files USING (source_file)
WHERE expected OR files.raw_rows > 0
