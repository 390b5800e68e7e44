SELECT complaint_id, count(*) AS row_count, count(DISTINCT r) AS distinct_rows,
       distinct_rows > 1 AS is_conflict
FROM raw_complaints r
WHERE complaint_id IS NOT NULL
GROUP BY complaint_id
HAVING row_count > 1
