-- scd2_apply: the job's result, stated in SQL over the landed tables.
WITH seed AS (
  SELECT CAST(row_number() OVER (ORDER BY passenger_id) AS INTEGER) AS passenger_sk, passenger_id, passenger_name,
         home_airport_code, frequent_flyer_tier, signup_date, TRUE AS is_current, DATE '2024-01-01' AS effective_from,
         CAST(NULL AS DATE) AS effective_to
  FROM passengers),
feed AS (SELECT DISTINCT passenger_id, passenger_name, home_airport_code, frequent_flyer_tier
         FROM passenger_updates WHERE feed_date = DATE '2024-02-01'),
cls AS (
  SELECT f.*, s.passenger_sk AS cur_sk, s.signup_date AS cur_signup,
         CASE WHEN s.passenger_sk IS NULL THEN
                CASE WHEN f.home_airport_code IS NULL OR f.frequent_flyer_tier IS NULL THEN 'quarantined' ELSE 'new_member' END
              WHEN coalesce(f.home_airport_code <> s.home_airport_code, FALSE)
                   OR coalesce(f.frequent_flyer_tier <> s.frequent_flyer_tier, FALSE) THEN
                CASE WHEN f.home_airport_code IS NULL OR f.frequent_flyer_tier IS NULL THEN 'quarantined' ELSE 'changed' END
              ELSE 'unchanged' END AS kind
  FROM feed f LEFT JOIN seed s ON f.passenger_id = s.passenger_id),
n AS (SELECT (SELECT count(*) FROM seed) AS n_seed, (SELECT count(*) FROM cls WHERE kind = 'new_member') AS n_new),
expired AS (
  SELECT s.passenger_sk, s.passenger_id, s.passenger_name, s.home_airport_code, s.frequent_flyer_tier, s.signup_date,
         FALSE AS is_current, s.effective_from, DATE '2024-02-01' AS effective_to
  FROM seed s WHERE s.passenger_sk IN (SELECT cur_sk FROM cls WHERE kind = 'changed')),
new_members AS (
  SELECT CAST((SELECT n_seed FROM n) + row_number() OVER (ORDER BY passenger_id) AS INTEGER) AS passenger_sk, passenger_id,
         passenger_name, home_airport_code, frequent_flyer_tier, DATE '2024-02-01' AS signup_date, TRUE AS is_current,
         DATE '2024-02-01' AS effective_from, CAST(NULL AS DATE) AS effective_to
  FROM cls WHERE kind = 'new_member'),
new_versions AS (
  SELECT CAST((SELECT n_seed + n_new FROM n) + row_number() OVER (ORDER BY passenger_id) AS INTEGER) AS passenger_sk,
         passenger_id, passenger_name, home_airport_code, frequent_flyer_tier, cur_signup AS signup_date, TRUE AS is_current,
         DATE '2024-02-01' AS effective_from, CAST(NULL AS DATE) AS effective_to
  FROM cls WHERE kind = 'changed'),
applied AS (
  SELECT * FROM seed WHERE passenger_sk NOT IN (SELECT passenger_sk FROM expired)
  UNION ALL SELECT * FROM expired UNION ALL SELECT * FROM new_members UNION ALL SELECT * FROM new_versions)
SELECT passenger_sk, passenger_id, passenger_name, home_airport_code, frequent_flyer_tier, signup_date, is_current, effective_from, effective_to FROM applied
