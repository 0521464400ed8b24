-- check_unique: the job's result, stated in SQL over the landed tables.
SELECT 'airports' AS table_name, airport_code AS key_value, count(*) AS row_count
FROM airports GROUP BY airport_code HAVING count(*) > 1
UNION ALL
SELECT 'aircraft', aircraft_code, count(*) FROM aircraft GROUP BY aircraft_code HAVING count(*) > 1
UNION ALL
SELECT 'passengers', CAST(passenger_id AS VARCHAR), count(*) FROM passengers GROUP BY passenger_id HAVING count(*) > 1
UNION ALL
SELECT 'flights', CAST(flight_id AS VARCHAR), count(*) FROM flights GROUP BY flight_id HAVING count(*) > 1
UNION ALL
SELECT 'bookings', CAST(booking_id AS VARCHAR), count(*) FROM bookings GROUP BY booking_id HAVING count(*) > 1
UNION ALL
SELECT 'passenger_updates', CAST(passenger_id AS VARCHAR) || '|' || strftime(feed_date, '%Y-%m-%d'), count(*)
FROM passenger_updates GROUP BY passenger_id, feed_date HAVING count(*) > 1
