SELECT checked_at,
       max(loaded_at AT TIME ZONE 'UTC') AS newest_loaded_at,
       (epoch_us(checked_at) - epoch_us(newest_loaded_at)) / 3600e6 AS age_hours,
       CASE WHEN age_hours <= 26 THEN 'pass' WHEN age_hours <= 72 THEN 'warn' ELSE 'error' END
           AS status
FROM generate_series(DATE '2026-08-07', DATE '2026-08-10', INTERVAL 1 DAY) AS times(checked_at)
LEFT JOIN raw_complaints ON date_received AT TIME ZONE 'UTC' >= checked_at - INTERVAL 400 DAY
GROUP BY checked_at
