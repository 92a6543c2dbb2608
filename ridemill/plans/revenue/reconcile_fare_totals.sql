WITH gaps AS (
    SELECT service, vendor_id,
        round(total_amount - list_sum([fare, extra, mta_tax, tip, tolls_amount,
            improvement_surcharge, congestion_surcharge, ehail_fee]), 2) AS gap
    FROM metered_trips
)
SELECT service, vendor_id, count(*) AS trips,
    count(*) FILTER (gap IS NULL) AS no_total,
    count(*) FILTER (gap = 0) AS balanced,
    count(*) FILTER (gap > 0) AS overpaid,
    count(*) FILTER (gap < 0) AS underpaid,
    coalesce(sum(abs(gap)), 0) AS absolute_gap
FROM gaps
GROUP BY ALL
