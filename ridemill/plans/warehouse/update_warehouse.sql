WITH later_trips AS (
    SELECT service, pickup_time, pickup_location_id, total_amount
    FROM trips WHERE service != 'yellow'
    UNION ALL
    SELECT service, pickup_time, pickup_location_id, total_amount
    FROM (SELECT DISTINCT * FROM latest_yellow_records WHERE is_trip)
),
later_zones AS (
    SELECT * FROM zone_edition
    UNION ALL
    SELECT * FROM zone_lookup ANTI JOIN zone_edition USING (locationid)
),
named AS (
    SELECT false AS is_after, service, pickup_time, zone_name, total_amount
    FROM trips LEFT JOIN zone_lookup ON locationid = pickup_location_id
    UNION ALL
    SELECT true, service, pickup_time, zone_name, total_amount
    FROM later_trips LEFT JOIN later_zones ON locationid = pickup_location_id
),
shares (is_after, question, label, amount) AS (
    SELECT is_after, 'season',
        ['Winter', 'Spring', 'Summer', 'Autumn'][month(pickup_time) % 12 // 3 + 1], 1
    FROM named
    UNION ALL
    SELECT is_after, 'period', metered_label, 1 FROM named JOIN hour_labels ON h = hour(pickup_time)
    UNION ALL
    SELECT is_after, 'weekday', dayname(pickup_time), 1 FROM named
    UNION ALL
    SELECT is_after, 'zone', zone_name, 1 FROM named
    UNION ALL
    SELECT is_after, 'paid', zone_name, total_amount::DECIMAL(30, 6) FROM named
    WHERE service != 'fhv'
)
SELECT question, label,
    coalesce(sum(amount) FILTER (NOT is_after), 0)::DOUBLE AS amount_before,
    coalesce(sum(amount) FILTER (is_after), 0)::DOUBLE AS amount_after
FROM shares
WHERE label IS NOT NULL
GROUP BY question, label
