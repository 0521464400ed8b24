-- resolve_geography: the job's result, stated in SQL over the landed tables.
SELECT DISTINCT airport_code, airport_name, city AS city_name, country AS country_name, region FROM airports
