-- flight_daily_snapshot: the job's result, stated in SQL over the landed tables.
WITH rows_once AS (SELECT DISTINCT booking_id, flight_id, booking_status, fare_amount, landed_at FROM bookings),
states AS (
  SELECT *, lead(landed_at) OVER (PARTITION BY booking_id ORDER BY landed_at) AS next_at FROM rows_once),
spans AS (
  SELECT f.flight_id, min(CAST(b.landed_at AS DATE)) AS first_day,
         least(any_value(f.flight_date), (SELECT max(CAST(landed_at AS DATE)) FROM bookings)) AS last_day
  FROM flights f JOIN bookings b ON b.flight_id = f.flight_id GROUP BY f.flight_id),
days AS (
  SELECT flight_id, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS snapshot_date
  FROM spans WHERE first_day <= last_day)
SELECT d.flight_id, d.snapshot_date, count(s.booking_id) AS confirmed,
       CAST(coalesce(sum(coalesce(s.fare_amount, 0)) FILTER (s.booking_id IS NOT NULL), 0) AS DECIMAL(38,2)) AS confirmed_fare
FROM days d LEFT JOIN states s
  ON s.flight_id = d.flight_id AND s.booking_status = 'Confirmed' AND CAST(s.landed_at AS DATE) <= d.snapshot_date
 AND (s.next_at IS NULL OR CAST(s.next_at AS DATE) > d.snapshot_date)
GROUP BY d.flight_id, d.snapshot_date
