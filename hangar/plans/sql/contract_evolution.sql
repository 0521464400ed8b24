-- contract_evolution: the job's result, stated in SQL over the landed tables.
SELECT booking_id, passenger_id, flight_id, booking_date, travel_date, fare_class, fare_amount, tax_amount, booking_status, miles_earned, CAST(NULL AS VARCHAR) AS promo_code, batch_date, landed_at AT TIME ZONE 'UTC' AS landed_at, 1 AS contract_version FROM bookings
UNION ALL
SELECT booking_id, passenger_id, flight_id, booking_date, travel_date, fare_class, fare_amount, tax_amount, booking_status, miles_earned, promo_code, batch_date, landed_at AT TIME ZONE 'UTC' AS landed_at, 2 AS contract_version FROM bookings_v2
