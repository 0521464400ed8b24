-- dim_aircraft: the job's result, stated in SQL over the landed tables.
SELECT CAST(row_number() OVER (ORDER BY aircraft_code) AS INTEGER) AS aircraft_sk, aircraft_code, model, manufacturer,
       seat_capacity
FROM aircraft
