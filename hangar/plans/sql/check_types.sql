-- check_types: the job's result, stated in SQL over the landed tables.
SELECT 'booking_id' AS column_name, count(*) FILTER (WHERE booking_id IS NOT NULL AND NOT (regexp_full_match(trim(booking_id), '-?[0-9]+') AND try_cast(trim(booking_id) AS BIGINT) IS NOT NULL)) AS bad_count FROM booking_text
UNION ALL
SELECT 'passenger_id' AS column_name, count(*) FILTER (WHERE passenger_id IS NOT NULL AND NOT (regexp_full_match(trim(passenger_id), '-?[0-9]+') AND try_cast(trim(passenger_id) AS BIGINT) IS NOT NULL)) AS bad_count FROM booking_text
UNION ALL
SELECT 'flight_id' AS column_name, count(*) FILTER (WHERE flight_id IS NOT NULL AND NOT (regexp_full_match(trim(flight_id), '-?[0-9]+') AND try_cast(trim(flight_id) AS BIGINT) IS NOT NULL)) AS bad_count FROM booking_text
UNION ALL
SELECT 'booking_date' AS column_name, count(*) FILTER (WHERE booking_date IS NOT NULL AND NOT (regexp_full_match(trim(booking_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(trim(booking_date), '%Y-%m-%d') IS NOT NULL)) AS bad_count FROM booking_text
UNION ALL
SELECT 'travel_date' AS column_name, count(*) FILTER (WHERE travel_date IS NOT NULL AND NOT (regexp_full_match(trim(travel_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(trim(travel_date), '%Y-%m-%d') IS NOT NULL)) AS bad_count FROM booking_text
UNION ALL
SELECT 'fare_class' AS column_name, count(*) FILTER (WHERE fare_class IS NOT NULL AND NOT (length(rtrim(fare_class)) <= 50)) AS bad_count FROM booking_text
UNION ALL
SELECT 'fare_amount' AS column_name, count(*) FILTER (WHERE fare_amount IS NOT NULL AND NOT (regexp_full_match(trim(fare_amount), '-?[0-9]{1,16}(\.[0-9]{1,2})?'))) AS bad_count FROM booking_text
UNION ALL
SELECT 'tax_amount' AS column_name, count(*) FILTER (WHERE tax_amount IS NOT NULL AND NOT (regexp_full_match(trim(tax_amount), '-?[0-9]{1,16}(\.[0-9]{1,2})?'))) AS bad_count FROM booking_text
UNION ALL
SELECT 'booking_status' AS column_name, count(*) FILTER (WHERE booking_status IS NOT NULL AND NOT (length(rtrim(booking_status)) <= 50)) AS bad_count FROM booking_text
UNION ALL
SELECT 'miles_earned' AS column_name, count(*) FILTER (WHERE miles_earned IS NOT NULL AND NOT (regexp_full_match(trim(miles_earned), '-?[0-9]+') AND try_cast(trim(miles_earned) AS INTEGER) IS NOT NULL)) AS bad_count FROM booking_text
