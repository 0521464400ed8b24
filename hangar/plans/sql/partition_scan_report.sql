-- partition_scan_report: the job's result, stated in SQL over the landed tables.
WITH members AS (
  SELECT passenger_id FROM passengers
  UNION SELECT passenger_id FROM passenger_updates WHERE home_airport_code IS NOT NULL AND frequent_flyer_tier IS NOT NULL),
gold AS (
  SELECT b.booking_id, b.passenger_id, CAST(year(b.booking_date) * 10000 + month(b.booking_date) * 100 + day(b.booking_date) AS INTEGER) AS booking_date_key, CAST(year(b.travel_date) * 10000 + month(b.travel_date) * 100 + day(b.travel_date) AS INTEGER) AS travel_date_key,
         b.booking_date, b.travel_date, b.fare_amount, b.tax_amount, b.miles_earned, b.fare_class, b.booking_status,
         f.flight_id, f.origin_airport_code, f.dest_airport_code, f.aircraft_code
  FROM bookings b JOIN flights f ON b.flight_id = f.flight_id
  WHERE b.passenger_id IN (SELECT passenger_id FROM members) AND b.fare_amount IS NOT NULL AND b.tax_amount IS NOT NULL AND b.miles_earned IS NOT NULL AND b.fare_class IS NOT NULL AND b.booking_status IS NOT NULL),
ranged AS (SELECT booking_date_key, CAST(1 + CAST(booking_date_key >= 20240131 AS INTEGER) + CAST(booking_date_key >= 20240229 AS INTEGER) + CAST(booking_date_key >= 20240331 AS INTEGER) + CAST(booking_date_key >= 20240430 AS INTEGER) + CAST(booking_date_key >= 20240531 AS INTEGER) + CAST(booking_date_key >= 20240630 AS INTEGER) + CAST(booking_date_key >= 20240731 AS INTEGER) + CAST(booking_date_key >= 20240831 AS INTEGER) + CAST(booking_date_key >= 20240930 AS INTEGER) + CAST(booking_date_key >= 20241031 AS INTEGER) + CAST(booking_date_key >= 20241130 AS INTEGER) + CAST(booking_date_key >= 20241231 AS INTEGER) AS INTEGER) AS range_id FROM gold),
ranges AS (SELECT CAST(r AS INTEGER) AS range_id FROM range(1, 14) t(r)),
counts AS (SELECT range_id, count(*) AS rows_held,
                  count(*) FILTER (WHERE booking_date_key BETWEEN 20240501 AND 20240531) AS rows_matching
           FROM ranged GROUP BY range_id)
SELECT r.range_id, coalesce(c.rows_held, 0) AS rows_held, coalesce(c.rows_matching, 0) AS rows_matching,
       r.range_id IN (5, 6) AS must_read
FROM ranges r LEFT JOIN counts c ON r.range_id = c.range_id
