-- silver_bookings_conform: the job's result, stated in SQL over the landed tables.
WITH spellings AS (
  SELECT kind, lower(trim(value, ' ')) AS folded, min(value) AS value FROM (
    SELECT 'class' AS kind, unnest(['Economy', 'Premium Economy', 'Business', 'First']) AS value
    UNION ALL SELECT 'status', unnest(['Confirmed', 'Cancelled', 'NoShow'])
    UNION ALL SELECT 'airport', airport_code FROM airports
    UNION ALL SELECT 'aircraft', aircraft_code FROM aircraft) v
  GROUP BY kind, lower(trim(value, ' ')))
SELECT b.booking_id, b.landed_at AT TIME ZONE 'UTC' AS landed_at, c.value AS fare_class, s.value AS booking_status,
       o.value AS origin_airport_code, d.value AS dest_airport_code, a.value AS aircraft_code
FROM bookings b
LEFT JOIN flights f ON f.flight_id = b.flight_id
LEFT JOIN spellings c ON c.kind = 'class' AND c.folded = lower(trim(b.fare_class, ' '))
LEFT JOIN spellings s ON s.kind = 'status' AND s.folded = lower(trim(b.booking_status, ' '))
LEFT JOIN spellings o ON o.kind = 'airport' AND o.folded = lower(trim(f.origin_airport_code, ' '))
LEFT JOIN spellings d ON d.kind = 'airport' AND d.folded = lower(trim(f.dest_airport_code, ' '))
LEFT JOIN spellings a ON a.kind = 'aircraft' AND a.folded = lower(trim(f.aircraft_code, ' '))
