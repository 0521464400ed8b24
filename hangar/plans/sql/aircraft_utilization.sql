-- aircraft_utilization: the job's result, stated in SQL over the landed tables.
WITH members AS (
  SELECT passenger_id FROM passengers
  UNION SELECT passenger_id FROM passenger_updates WHERE home_airport_code IS NOT NULL AND frequent_flyer_tier IS NOT NULL),
gold AS (
  SELECT b.booking_id, b.passenger_id, CAST(year(b.booking_date) * 10000 + month(b.booking_date) * 100 + day(b.booking_date) AS INTEGER) AS booking_date_key, CAST(year(b.travel_date) * 10000 + month(b.travel_date) * 100 + day(b.travel_date) AS INTEGER) AS travel_date_key,
         b.booking_date, b.travel_date, b.fare_amount, b.tax_amount, b.miles_earned, b.fare_class, b.booking_status,
         f.flight_id, f.origin_airport_code, f.dest_airport_code, f.aircraft_code
  FROM bookings b JOIN flights f ON b.flight_id = f.flight_id
  WHERE b.passenger_id IN (SELECT passenger_id FROM members) AND b.fare_amount IS NOT NULL AND b.tax_amount IS NOT NULL AND b.miles_earned IS NOT NULL AND b.fare_class IS NOT NULL AND b.booking_status IS NOT NULL),
per_flight AS (SELECT flight_id, count(*) AS n FROM gold GROUP BY flight_id)
SELECT a.manufacturer, a.model, count(*) AS flights, CAST(sum(a.seat_capacity) AS BIGINT) AS seats_offered,
       CAST(coalesce(sum(p.n), 0) AS BIGINT) AS bookings
FROM flights f LEFT JOIN aircraft a ON f.aircraft_code = a.aircraft_code LEFT JOIN per_flight p ON f.flight_id = p.flight_id
GROUP BY a.manufacturer, a.model
