-- booking_lifecycle: the job's result, stated in SQL over the landed tables.
WITH rows_once AS (
  SELECT DISTINCT booking_id, passenger_id, flight_id, booking_date, travel_date, booking_status, landed_at AT TIME ZONE 'UTC' AS landed
  FROM bookings),
steps AS (
  SELECT *, row_number() OVER w AS step, row_number() OVER (PARTITION BY booking_id ORDER BY landed DESC) AS from_last,
         row_number() OVER w > 1 AND booking_status IS DISTINCT FROM lag(booking_status) OVER w AS changed
  FROM rows_once WINDOW w AS (PARTITION BY booking_id ORDER BY landed)),
since AS (
  SELECT booking_id, count(*) FILTER (changed) AS status_changes, max(landed) FILTER (changed OR step = 1) AS status_since
  FROM steps GROUP BY booking_id)
SELECT l.booking_id, l.passenger_id, l.flight_id, l.booking_date, l.travel_date, f.landed AS first_landed_at,
       f.booking_status AS first_status, l.booking_status AS current_status, s.status_since, CAST(s.status_changes AS INTEGER) AS status_changes,
       CASE WHEN l.booking_status = 'Cancelled' THEN CAST(l.travel_date - CAST(s.status_since AS DATE) AS INTEGER) END AS notice_days
FROM steps l JOIN steps f ON f.booking_id = l.booking_id AND f.step = 1 JOIN since s ON s.booking_id = l.booking_id
WHERE l.from_last = 1
