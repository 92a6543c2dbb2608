SELECT service, payment_type, pickup_period, count(*) AS trips,
    count(*) FILTER (tip > 0) AS tipped,
    coalesce(sum(tip), 0) AS tips,
    sum(tip) / sum(fare) FILTER (tip IS NOT NULL) AS tip_rate
FROM metered_trips
GROUP BY ALL
