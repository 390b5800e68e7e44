WITH midnights AS (
    SELECT unnest(generate_series(DATE '2026-08-07', DATE '2026-08-21', INTERVAL 1 DAY)) AS known_at
),
standing AS (
    SELECT known_at, complaint_id,
           arg_max(response_bucket, loaded_at) FILTER (loaded_at <= known_at) AS response_bucket,
           arg_max(response_bucket, loaded_at) AS final_bucket
    FROM versions, midnights
    GROUP BY known_at, complaint_id
)
SELECT known_at, response_bucket, count(complaint_id) AS complaint_count,
       count(*) FILTER (final_bucket != response_bucket) AS revised_count
FROM (SELECT * FROM response_buckets, midnights)
LEFT JOIN standing USING (known_at, response_bucket)
GROUP BY known_at, response_bucket
