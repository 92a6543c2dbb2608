WITH bookings AS (
    SELECT source_file, fare,
        struct_pack(vendor_id, pickup_time, dropoff_time, pickup_location_id, dropoff_location_id)
            AS trip
    FROM metered_records
    WHERE service = 'yellow'
)
SELECT unnest(charge.trip), charge.fare,
    charge.source_file AS charge_file, reversal.source_file AS reversal_file
FROM bookings AS charge
JOIN bookings AS reversal
    ON charge.trip IS NOT DISTINCT FROM reversal.trip AND charge.fare = -reversal.fare
WHERE charge.fare > 0
