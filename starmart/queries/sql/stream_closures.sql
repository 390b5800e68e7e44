WITH opened AS (
    SELECT complaint_id, min(loaded_at) AS opened_at
    FROM update_versions
    WHERE response_bucket = 'in_progress'
    GROUP BY complaint_id
)
SELECT o.complaint_id, opened_at, min(loaded_at) AS closed_at,
       arg_min(response_bucket, loaded_at) AS closing_bucket,
       (epoch_us(closed_at) - epoch_us(opened_at)) / 3600e6 AS hours_open
FROM opened o
LEFT JOIN update_versions v ON v.complaint_id = o.complaint_id AND v.loaded_at > o.opened_at
                           AND v.response_bucket NOT IN ('in_progress', 'no_response')
GROUP BY 1, 2
