-- load_factor: the job's result, stated in SQL over the landed tables.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY landed_at DESC) AS rn FROM bookings) r
  WHERE rn = 1),
conf AS (SELECT flight_id, count(*) AS confirmed FROM latest WHERE booking_status = 'Confirmed' GROUP BY flight_id)
SELECT f.flight_id, coalesce(c.confirmed, 0) AS confirmed, a.seat_capacity,
       CAST(coalesce(c.confirmed, 0) AS DOUBLE) / a.seat_capacity AS load_factor
FROM flights f LEFT JOIN conf c ON f.flight_id = c.flight_id LEFT JOIN aircraft a ON f.aircraft_code = a.aircraft_code
