-- check_grain: the job's result, stated in SQL over the landed tables.
WITH dp AS (SELECT passenger_id, CAST(row_number() OVER (ORDER BY passenger_id) AS INTEGER) AS passenger_sk FROM passengers),
df AS (SELECT flight_id, CAST(row_number() OVER (ORDER BY flight_id) AS INTEGER) AS flight_sk FROM flights),
fact AS (
  SELECT CAST(row_number() OVER (ORDER BY b.booking_id, b.landed_at) AS BIGINT) AS fact_ticket_sales_id, b.booking_id,
         CAST(year(b.booking_date) * 10000 + month(b.booking_date) * 100 + day(b.booking_date) AS INTEGER) AS booking_date_key, CAST(year(b.travel_date) * 10000 + month(b.travel_date) * 100 + day(b.travel_date) AS INTEGER) AS travel_date_key,
         dp.passenger_sk, df.flight_sk, b.fare_amount, b.tax_amount, b.miles_earned, b.fare_class, b.booking_status,
         b.booking_date
  FROM bookings b JOIN dp ON b.passenger_id = dp.passenger_id JOIN df ON b.flight_id = df.flight_id
  WHERE b.fare_amount IS NOT NULL AND b.tax_amount IS NOT NULL AND b.miles_earned IS NOT NULL AND b.fare_class IS NOT NULL AND b.booking_status IS NOT NULL)
SELECT booking_id, count(*) AS row_count FROM fact GROUP BY booking_id HAVING count(*) > 1
