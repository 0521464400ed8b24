-- contract_freshness: the job's result, stated in SQL over the landed tables.
WITH last AS (SELECT batch_date, max(landed_at) AS last_landed_at FROM bookings GROUP BY batch_date),
days AS (SELECT CAST(unnest(generate_series(CAST(min(batch_date) AS TIMESTAMP), CAST(max(batch_date) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS batch_date FROM bookings)
SELECT d.batch_date, l.last_landed_at AT TIME ZONE 'UTC' AS last_landed_at,
       CASE WHEN l.last_landed_at IS NULL THEN 'missing'
            WHEN epoch_us(l.last_landed_at) - epoch_us(CAST(d.batch_date AS TIMESTAMP)) <= CAST(3 * 3600 AS BIGINT) * 1000000 THEN 'on_time'
            WHEN epoch_us(l.last_landed_at) - epoch_us(CAST(d.batch_date AS TIMESTAMP)) <= CAST(6 * 3600 AS BIGINT) * 1000000 THEN 'late'
            ELSE 'notify' END AS status
FROM days d LEFT JOIN last l ON d.batch_date = l.batch_date
