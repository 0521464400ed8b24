-- append_table: the job's result, stated in SQL over the landed tables.
WITH v AS (
  SELECT batch_date, count(*) AS batch_rows,
         bool_and(NOT (booking_id IS NULL OR passenger_id IS NULL OR flight_id IS NULL OR booking_date IS NULL
                       OR travel_date IS NULL OR fare_class IS NULL OR fare_amount IS NULL OR tax_amount IS NULL
                       OR booking_status IS NULL OR miles_earned IS NULL OR length(rtrim(fare_class)) > 50
                       OR length(rtrim(booking_status)) > 50)) AS accepted
  FROM bookings GROUP BY batch_date)
SELECT batch_date, batch_rows, accepted,
       CAST(sum(CASE WHEN accepted THEN batch_rows ELSE 0 END) OVER (ORDER BY batch_date) AS BIGINT) AS table_rows
FROM v
