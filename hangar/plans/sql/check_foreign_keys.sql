-- check_foreign_keys: the job's result, stated in SQL over the landed tables.
SELECT 'bookings.passenger_id' AS relation, b.passenger_id AS child_value, count(*) AS row_count
FROM bookings b
WHERE b.passenger_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM passengers p WHERE p.passenger_id = b.passenger_id)
GROUP BY b.passenger_id
UNION ALL
SELECT 'bookings.flight_id', b.flight_id, count(*)
FROM bookings b
WHERE b.flight_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM flights f WHERE f.flight_id = b.flight_id)
GROUP BY b.flight_id
