-- check_not_null: the job's result, stated in SQL over the landed tables.
SELECT 'booking_id' AS column_name, count(*) FILTER (WHERE booking_id IS NULL) AS null_count FROM bookings
UNION ALL
SELECT 'passenger_id' AS column_name, count(*) FILTER (WHERE passenger_id IS NULL) AS null_count FROM bookings
UNION ALL
SELECT 'flight_id' AS column_name, count(*) FILTER (WHERE flight_id IS NULL) AS null_count FROM bookings
UNION ALL
SELECT 'booking_date' AS column_name, count(*) FILTER (WHERE booking_date IS NULL) AS null_count FROM bookings
UNION ALL
SELECT 'travel_date' AS column_name, count(*) FILTER (WHERE travel_date IS NULL) AS null_count FROM bookings
UNION ALL
SELECT 'fare_class' AS column_name, count(*) FILTER (WHERE fare_class IS NULL) AS null_count FROM bookings
UNION ALL
SELECT 'fare_amount' AS column_name, count(*) FILTER (WHERE fare_amount IS NULL) AS null_count FROM bookings
UNION ALL
SELECT 'tax_amount' AS column_name, count(*) FILTER (WHERE tax_amount IS NULL) AS null_count FROM bookings
UNION ALL
SELECT 'booking_status' AS column_name, count(*) FILTER (WHERE booking_status IS NULL) AS null_count FROM bookings
UNION ALL
SELECT 'miles_earned' AS column_name, count(*) FILTER (WHERE miles_earned IS NULL) AS null_count FROM bookings
