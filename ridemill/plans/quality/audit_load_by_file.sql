SELECT service, source_file, sum(copies)::BIGINT AS raw_rows,
    raw_rows - count(*) AS repeated_rows,
    count(*) FILTER (NOT is_trip) AS filtered_rows,
    count(*) FILTER (is_trip) AS loaded_rows,
    (sum(loaded_rows) OVER (PARTITION BY service ORDER BY source_file))::BIGINT AS table_rows,
    if(service = 'fhv', 8, 22) AS table_columns
FROM (SELECT *, count(*) AS copies FROM records GROUP BY ALL)
GROUP BY service, source_file
