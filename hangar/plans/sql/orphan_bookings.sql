-- orphan_bookings: the job's result, stated in SQL over the landed tables.
SELECT booking_id, landed_at AT TIME ZONE 'UTC' AS landed_at, reason FROM (
  SELECT b.booking_id, b.landed_at,
         CASE WHEN p.passenger_id IS NULL THEN 'unknown_passenger'
              WHEN f.flight_id IS NULL THEN 'unknown_flight'
              WHEN NOT (b.fare_amount IS NOT NULL AND b.tax_amount IS NOT NULL AND b.miles_earned IS NOT NULL AND b.fare_class IS NOT NULL AND b.booking_status IS NOT NULL) THEN 'missing_value' END AS reason
  FROM bookings b LEFT JOIN passengers p ON b.passenger_id = p.passenger_id
       LEFT JOIN flights f ON b.flight_id = f.flight_id) r
WHERE reason IS NOT NULL
