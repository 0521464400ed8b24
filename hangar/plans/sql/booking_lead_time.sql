-- booking_lead_time: the job's result, stated in SQL over the landed tables.
WITH members AS (
  SELECT passenger_id FROM passengers
  UNION SELECT passenger_id FROM passenger_updates WHERE home_airport_code IS NOT NULL AND frequent_flyer_tier IS NOT NULL),
gold AS (
  SELECT b.booking_id, b.passenger_id, CAST(year(b.booking_date) * 10000 + month(b.booking_date) * 100 + day(b.booking_date) AS INTEGER) AS booking_date_key, CAST(year(b.travel_date) * 10000 + month(b.travel_date) * 100 + day(b.travel_date) AS INTEGER) AS travel_date_key,
         b.booking_date, b.travel_date, b.fare_amount, b.tax_amount, b.miles_earned, b.fare_class, b.booking_status,
         f.flight_id, f.origin_airport_code, f.dest_airport_code, f.aircraft_code
  FROM bookings b JOIN flights f ON b.flight_id = f.flight_id
  WHERE b.passenger_id IN (SELECT passenger_id FROM members) AND b.fare_amount IS NOT NULL AND b.tax_amount IS NOT NULL AND b.miles_earned IS NOT NULL AND b.fare_class IS NOT NULL AND b.booking_status IS NOT NULL),
l AS (SELECT fare_class, CAST(travel_date - booking_date AS INTEGER) AS lead FROM gold),
r AS (SELECT fare_class, lead, row_number() OVER (PARTITION BY fare_class ORDER BY lead) AS rn,
             count(*) OVER (PARTITION BY fare_class) AS n FROM l)
SELECT fare_class, count(*) AS bookings, min(lead) AS min_lead,
       min(lead) FILTER (WHERE rn >= ceil(n * 0.5)) AS median_lead,
       min(lead) FILTER (WHERE rn >= ceil(n * 0.9)) AS p90_lead,
       max(lead) AS max_lead, avg(lead) AS mean_lead
FROM r GROUP BY fare_class
