-- booking_file_ingest: the job's result, stated in SQL over the landed tables.
WITH typed AS (
  SELECT source_file, line_number,
         CASE WHEN regexp_full_match(trim(booking_id), '-?[0-9]+') THEN try_cast(trim(booking_id) AS BIGINT) END AS booking_id,
         CASE WHEN regexp_full_match(trim(passenger_id), '-?[0-9]+') THEN try_cast(trim(passenger_id) AS BIGINT) END AS passenger_id,
         CASE WHEN regexp_full_match(trim(flight_id), '-?[0-9]+') THEN try_cast(trim(flight_id) AS BIGINT) END AS flight_id,
         CASE WHEN regexp_full_match(trim(booking_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(booking_date), '%Y-%m-%d') AS DATE) END AS booking_date,
         CASE WHEN regexp_full_match(trim(travel_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(travel_date), '%Y-%m-%d') AS DATE) END AS travel_date,
         CASE WHEN length(fare_class) > 0 AND length(rtrim(fare_class)) <= 50 THEN fare_class END AS fare_class,
         CASE WHEN regexp_full_match(trim(fare_amount), '-?[0-9]{1,16}(\.[0-9]{1,2})?') THEN CAST(trim(fare_amount) AS DECIMAL(18,2)) END AS fare_amount,
         CASE WHEN regexp_full_match(trim(tax_amount), '-?[0-9]{1,16}(\.[0-9]{1,2})?') THEN CAST(trim(tax_amount) AS DECIMAL(18,2)) END AS tax_amount,
         CASE WHEN length(booking_status) > 0 AND length(rtrim(booking_status)) <= 50 THEN booking_status END AS booking_status,
         CASE WHEN regexp_full_match(trim(miles_earned), '-?[0-9]+') THEN try_cast(trim(miles_earned) AS INTEGER) END AS miles_earned
  FROM booking_text
  WHERE NOT suffix(source_file, '-resend.csv'))
SELECT * FROM typed
WHERE booking_id IS NOT NULL AND passenger_id IS NOT NULL AND flight_id IS NOT NULL AND booking_date IS NOT NULL AND travel_date IS NOT NULL AND fare_class IS NOT NULL AND fare_amount IS NOT NULL AND tax_amount IS NOT NULL AND booking_status IS NOT NULL AND miles_earned IS NOT NULL
