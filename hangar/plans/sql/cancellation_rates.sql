-- cancellation_rates: the job's result, stated in SQL over the landed tables.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY landed_at DESC) AS rn FROM bookings) r
  WHERE rn = 1)
SELECT CAST(date_trunc('month', booking_date) AS DATE) AS booking_month, fare_class, count(*) AS bookings,
       count(*) FILTER (WHERE booking_status = 'Cancelled') AS cancelled,
       count(*) FILTER (WHERE booking_status = 'NoShow') AS no_shows,
       CAST(count(*) FILTER (WHERE booking_status = 'Cancelled') AS DOUBLE) / count(*) AS cancel_rate
FROM latest GROUP BY 1, 2
