-- scd2_initial: the job's result, stated in SQL over the landed tables.
WITH seed AS (
  SELECT CAST(row_number() OVER (ORDER BY passenger_id) AS INTEGER) AS passenger_sk, passenger_id, passenger_name,
         home_airport_code, frequent_flyer_tier, signup_date, TRUE AS is_current, DATE '2024-01-01' AS effective_from,
         CAST(NULL AS DATE) AS effective_to
  FROM passengers)
SELECT * FROM seed
