-- Each table gets one extra row of nulls, which is not counted, so that empty ones appear too.
WITH yellow AS (FROM yellow_trips UNION ALL BY NAME SELECT NULL AS source_file),
green AS (FROM green_trips UNION ALL BY NAME SELECT NULL AS source_file),
fhv AS (FROM fhv_trips UNION ALL BY NAME SELECT NULL AS source_file),
cells AS (
    SELECT 'yellow' AS service, name AS column_name, value.*
    FROM (UNPIVOT (SELECT {kind: typeof(COLUMNS(*)), text: COLUMNS(*)::TEXT} FROM yellow) ON *)
    UNION ALL
    SELECT 'green', name, value.*
    FROM (UNPIVOT (SELECT {kind: typeof(COLUMNS(*)), text: COLUMNS(*)::TEXT} FROM green) ON *)
    UNION ALL
    SELECT 'fhv', name, value.*
    FROM (UNPIVOT (SELECT {kind: typeof(COLUMNS(*)), text: COLUMNS(*)::TEXT} FROM fhv) ON *)
),
typed AS (
    SELECT *, kind = 'DOUBLE' AND text LIKE '%nan' AS is_nan,
        if(kind IN ('DOUBLE', 'BIGINT') AND NOT is_nan, text, NULL)::DOUBLE AS number,
        if(kind = 'TIMESTAMP', text, NULL)::TIMESTAMP AS instant
    FROM cells
)
SELECT service, column_name, count(*) - 1 AS num_rows, num_rows - count(text) AS null_count,
    count(*) FILTER (is_nan) AS nan_count,
    count(DISTINCT if(number = 0, '0', text)) FILTER (NOT is_nan) AS distinct_values,
    min(number) AS min_number, max(number) AS max_number,
    min(instant) AS min_time, max(instant) AS max_time,
    (max(length(text)) FILTER (kind = 'VARCHAR'))::INT AS max_length
FROM typed
GROUP BY ALL
