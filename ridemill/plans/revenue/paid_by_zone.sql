SELECT zone_name, count(*) AS trips,
    coalesce(sum(total_amount) FILTER (service = 'yellow'), 0) AS yellow_paid,
    coalesce(sum(total_amount) FILTER (service = 'green'), 0) AS green_paid,
    yellow_paid + green_paid AS total_paid,
    avg(total_amount) AS mean_paid,
    (rank() OVER (ORDER BY round(total_paid, 2) DESC))::INT AS paid_rank
FROM metered_trips
JOIN zone_lookup ON locationid = pickup_location_id
GROUP BY zone_name
