-- dim_date: the job's result, stated in SQL over the landed tables.
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS full_date, CAST(day(d) AS TINYINT) AS day_number,
       CAST(month(d) AS TINYINT) AS month_number, strftime(d, '%B') AS month_name, CAST(year(d) AS INTEGER) AS year_number
FROM (SELECT booking_date AS d FROM bookings UNION SELECT travel_date FROM bookings) s
WHERE d IS NOT NULL
