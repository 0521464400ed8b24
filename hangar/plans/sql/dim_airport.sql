-- dim_airport: the job's result, stated in SQL over the landed tables.
SELECT CAST(row_number() OVER (ORDER BY airport_code) AS INTEGER) AS airport_sk, airport_code, airport_name, city,
       country, region
FROM airports
