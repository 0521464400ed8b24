-- booking_latest_state: the job's result, stated in SQL over the landed tables.
SELECT booking_id, passenger_id, flight_id, booking_date, travel_date, fare_class, fare_amount, tax_amount, booking_status, miles_earned, batch_date, landed_at AT TIME ZONE 'UTC' AS landed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY landed_at DESC) AS rn FROM bookings) r
WHERE rn = 1
