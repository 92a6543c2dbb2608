SELECT zone_name,
    count(*) FILTER (service = 'yellow') AS yellow,
    count(*) FILTER (service = 'green') AS green,
    count(*) FILTER (service = 'fhv') AS fhv,
    count(service) AS rides,
    CASE WHEN rides = 0 THEN NULL WHEN yellow >= green AND yellow >= fhv THEN 'yellow'
        WHEN green >= fhv THEN 'green' ELSE 'fhv' END AS leading_service,
    (rank() OVER (ORDER BY rides DESC))::INT AS rides_rank
FROM zone_lookup
LEFT JOIN trips ON locationid = pickup_location_id
GROUP BY zone_name
