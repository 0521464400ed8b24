-- surrogate_keys: the job's result, stated in SQL over the landed tables.
WITH first AS (SELECT DISTINCT passenger_id FROM passengers WHERE passenger_id IS NOT NULL),
second AS (SELECT DISTINCT passenger_id FROM passenger_updates
           WHERE passenger_id IS NOT NULL AND passenger_id NOT IN (SELECT passenger_id FROM first)),
n AS (SELECT count(*) AS n FROM first)
SELECT passenger_id, CAST(row_number() OVER (ORDER BY passenger_id) AS INTEGER) AS sk, 1 AS load FROM first
UNION ALL
SELECT passenger_id, CAST((SELECT n FROM n) + row_number() OVER (ORDER BY passenger_id) AS INTEGER), 2 FROM second
