-- range_partition: the job's result, stated in SQL over the landed tables.
SELECT booking_date_key, CAST(1 + CAST(booking_date_key >= 20240131 AS INTEGER) + CAST(booking_date_key >= 20240229 AS INTEGER) + CAST(booking_date_key >= 20240331 AS INTEGER) + CAST(booking_date_key >= 20240430 AS INTEGER) + CAST(booking_date_key >= 20240531 AS INTEGER) + CAST(booking_date_key >= 20240630 AS INTEGER) + CAST(booking_date_key >= 20240731 AS INTEGER) + CAST(booking_date_key >= 20240831 AS INTEGER) + CAST(booking_date_key >= 20240930 AS INTEGER) + CAST(booking_date_key >= 20241031 AS INTEGER) + CAST(booking_date_key >= 20241130 AS INTEGER) + CAST(booking_date_key >= 20241231 AS INTEGER) AS INTEGER) AS range_id
FROM (SELECT DISTINCT CAST(year(booking_date) * 10000 + month(booking_date) * 100 + day(booking_date) AS INTEGER) AS booking_date_key FROM bookings WHERE booking_date IS NOT NULL) k
