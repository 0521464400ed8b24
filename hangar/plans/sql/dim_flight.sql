-- dim_flight: the job's result, stated in SQL over the landed tables.
SELECT CAST(row_number() OVER (ORDER BY flight_id) AS INTEGER) AS flight_sk, flight_id, flight_number,
       origin_airport_code, dest_airport_code, aircraft_code, flight_date
FROM flights
