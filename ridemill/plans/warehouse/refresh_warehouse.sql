SELECT table_name, count(service) AS num_rows, num_columns,
    min(pickup_time) AS first_pickup, max(pickup_time) AS last_pickup
FROM (VALUES ('yellow', 22), ('green', 22), ('fhv', 8)) AS tables (table_name, num_columns)
LEFT JOIN trips ON service = table_name
GROUP BY ALL
UNION ALL
SELECT 'combined', count(*), 4, min(pickup_time), max(pickup_time) FROM trips
UNION ALL
SELECT 'zones', count(*), 4, NULL, NULL FROM zone_lookup
