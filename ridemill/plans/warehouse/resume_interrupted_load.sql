SELECT service, source_file, sum(copies)::BIGINT AS raw_rows,
    count(*) FILTER (is_trip) AS loaded_rows,
    sum(total_amount) FILTER (is_trip) AS paid
FROM (SELECT *, count(*) AS copies FROM records GROUP BY ALL)
GROUP BY ALL
