-- dim_country: the job's result, stated in SQL over the landed tables.
SELECT CAST(row_number() OVER (ORDER BY country) AS INTEGER) AS country_sk, country AS country_name, region
FROM (SELECT DISTINCT country, region FROM airports) c
