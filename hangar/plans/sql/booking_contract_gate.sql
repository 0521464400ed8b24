-- booking_contract_gate: the job's result, stated in SQL over the landed tables.
WITH g AS (
  SELECT booking_id, batch_date, landed_at,
    list_sort(list_filter([
    CASE WHEN booking_id IS NULL THEN 'booking_id:required' END,
    CASE WHEN passenger_id IS NULL THEN 'passenger_id:required' END,
    CASE WHEN flight_id IS NULL THEN 'flight_id:required' END,
    CASE WHEN booking_date IS NULL THEN 'booking_date:required' END,
    CASE WHEN travel_date IS NULL THEN 'travel_date:required' END,
    CASE WHEN fare_class IS NULL THEN 'fare_class:required' END,
    CASE WHEN fare_amount IS NULL THEN 'fare_amount:required' END,
    CASE WHEN tax_amount IS NULL THEN 'tax_amount:required' END,
    CASE WHEN booking_status IS NULL THEN 'booking_status:required' END,
    CASE WHEN miles_earned IS NULL THEN 'miles_earned:required' END,
    CASE WHEN length(rtrim(fare_class)) > 50 THEN 'fare_class:length' END,
    CASE WHEN length(rtrim(booking_status)) > 50 THEN 'booking_status:length' END,
    CASE WHEN fare_class IS NOT NULL AND fare_class NOT IN ('Economy', 'Premium Economy', 'Business', 'First') THEN 'fare_class:allowed' END,
    CASE WHEN booking_status IS NOT NULL AND booking_status NOT IN ('Confirmed', 'Cancelled', 'NoShow') THEN 'booking_status:allowed' END], lambda x: x IS NOT NULL)) AS broken_rules
  FROM bookings)
SELECT booking_id, batch_date, landed_at AT TIME ZONE 'UTC' AS landed_at, broken_rules,
       CASE WHEN len(broken_rules) = 0 THEN 'accepted' ELSE 'quarantined' END AS verdict
FROM g
