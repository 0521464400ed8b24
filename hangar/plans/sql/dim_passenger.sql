-- dim_passenger: the job's result, stated in SQL over the landed tables.
SELECT CAST(row_number() OVER (ORDER BY passenger_id) AS INTEGER) AS passenger_sk, passenger_id, passenger_name,
       home_airport_code, frequent_flyer_tier, signup_date
FROM passengers
