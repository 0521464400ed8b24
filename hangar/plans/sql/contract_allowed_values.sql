-- contract_allowed_values: the job's result, stated in SQL over the landed tables.
SELECT 'fare_class' AS column_name, fare_class AS value, count(*) AS row_count
FROM bookings WHERE fare_class IS NOT NULL AND fare_class NOT IN ('Economy', 'Premium Economy', 'Business', 'First')
GROUP BY fare_class
UNION ALL
SELECT 'booking_status', booking_status, count(*)
FROM bookings WHERE booking_status IS NOT NULL AND booking_status NOT IN ('Confirmed', 'Cancelled', 'NoShow')
GROUP BY booking_status
