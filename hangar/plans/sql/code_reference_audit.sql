-- code_reference_audit: the job's result, stated in SQL over the landed tables.
SELECT 'flights.origin_airport_code' AS relation, c.origin_airport_code AS code, count(*) AS row_count FROM flights c WHERE c.origin_airport_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM airports p WHERE p.airport_code = c.origin_airport_code) GROUP BY c.origin_airport_code
UNION ALL
SELECT 'flights.dest_airport_code' AS relation, c.dest_airport_code AS code, count(*) AS row_count FROM flights c WHERE c.dest_airport_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM airports p WHERE p.airport_code = c.dest_airport_code) GROUP BY c.dest_airport_code
UNION ALL
SELECT 'passengers.home_airport_code' AS relation, c.home_airport_code AS code, count(*) AS row_count FROM passengers c WHERE c.home_airport_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM airports p WHERE p.airport_code = c.home_airport_code) GROUP BY c.home_airport_code
UNION ALL
SELECT 'flights.aircraft_code' AS relation, c.aircraft_code AS code, count(*) AS row_count FROM flights c WHERE c.aircraft_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM aircraft p WHERE p.aircraft_code = c.aircraft_code) GROUP BY c.aircraft_code
