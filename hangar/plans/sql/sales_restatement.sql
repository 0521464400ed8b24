-- sales_restatement: the job's result, stated in SQL over the landed tables.
WITH states AS (
  SELECT DISTINCT booking_id, CAST(date_trunc('month', booking_date) AS DATE) AS booking_month, landed_at AT TIME ZONE 'UTC' AS landed,
         CASE WHEN booking_status = 'Confirmed' THEN coalesce(fare_amount, 0) ELSE 0 END AS fare
  FROM bookings),
months AS (SELECT DISTINCT booking_month, booking_month + INTERVAL 1 MONTH + INTERVAL 1 DAY AS closes FROM states),
reported AS (
  SELECT booking_month, sum(fare) AS fare FROM (
    SELECT m.booking_month, arg_max(s.booking_month, s.landed) AS in_month, arg_max(s.fare, s.landed) AS fare
    FROM months m JOIN states s ON s.landed < m.closes GROUP BY m.booking_month, s.booking_id) r
  WHERE in_month = booking_month GROUP BY booking_month),
latest AS (
  SELECT arg_max(booking_month, landed) AS booking_month, arg_max(fare, landed) AS fare, min(landed) AS first_at FROM states GROUP BY booking_id),
current AS (
  SELECT m.booking_month, sum(l.fare) AS fare, sum(l.fare) FILTER (l.first_at >= m.closes) AS late
  FROM months m JOIN latest l ON l.booking_month = m.booking_month GROUP BY m.booking_month)
SELECT m.booking_month, CAST(coalesce(r.fare, 0) AS DECIMAL(38,2)) AS reported_fare, CAST(coalesce(c.late, 0) AS DECIMAL(38,2)) AS late_fare,
       CAST(coalesce(c.fare, 0) - coalesce(r.fare, 0) - coalesce(c.late, 0) AS DECIMAL(38,2)) AS amended_fare,
       CAST(coalesce(c.fare, 0) AS DECIMAL(38,2)) AS current_fare
FROM months m LEFT JOIN reported r ON r.booking_month = m.booking_month LEFT JOIN current c ON c.booking_month = m.booking_month
