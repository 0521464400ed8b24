-- dim_airport_snowflake: the job's result, stated in SQL over the landed tables.
WITH country AS (SELECT CAST(row_number() OVER (ORDER BY country) AS INTEGER) AS country_sk, country AS country_name, region
            FROM (SELECT DISTINCT country, region FROM airports) c),
city AS (SELECT CAST(row_number() OVER (ORDER BY a.city, k.country_sk) AS INTEGER) AS city_sk, a.city AS city_name,
                k.country_sk, k.country_name
         FROM (SELECT DISTINCT city, country FROM airports) a JOIN country k ON a.country = k.country_name)
SELECT CAST(row_number() OVER (ORDER BY a.airport_code) AS INTEGER) AS airport_sk, a.airport_code, a.airport_name, c.city_sk
FROM (SELECT DISTINCT airport_code, airport_name, city, country FROM airports) a
JOIN city c ON a.city = c.city_name AND a.country = c.country_name
