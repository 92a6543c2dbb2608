-- The nth charge of a kind is cancelled by the nth reversal of that kind.
WITH bookings AS (
    SELECT pickup_location_id, total_amount, fare > 0 AS is_charge,
        (service, vendor_id, pickup_time, dropoff_time, pickup_location_id, dropoff_location_id,
            distance, abs(fare), if(is_charge, total_amount, -total_amount)) AS kind,
        row_number() OVER (PARTITION BY kind, is_charge) AS nth
    FROM (SELECT DISTINCT * FROM metered_records WHERE distance > 0 AND fare != 0)
),
paired AS (SELECT *, count(*) OVER (PARTITION BY kind, nth) = 2 AS has_partner FROM bookings)
SELECT pickup_location_id AS location_id,
    count(*) FILTER (is_charge) AS charges,
    count(*) FILTER (is_charge AND has_partner) AS cancelled,
    count(*) FILTER (NOT is_charge AND NOT has_partner) AS open_reversals,
    coalesce(sum(total_amount) FILTER (is_charge), 0) AS gross_paid,
    coalesce(sum(total_amount) FILTER (is_charge AND NOT has_partner), 0) AS net_paid
FROM paired
GROUP BY ALL
