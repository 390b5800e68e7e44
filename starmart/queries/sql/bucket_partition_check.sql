WITH parts AS (UNPIVOT (SELECT COLUMNS('_count$') FROM state_summary) ON COLUMNS(*))
SELECT left_out,
       (SELECT count(*) FROM state_summary) AS cells,
       count(*) FILTER (value > 0) AS mismatched_cells,
       coalesce(sum(value), 0)::BIGINT AS missing_complaints
FROM (SELECT 'none' AS left_out UNION ALL SELECT * FROM response_buckets)
LEFT JOIN parts ON name = left_out || '_count'
GROUP BY left_out
