-- The row that stands for each complaint in each of the later loads, the full load aside.
SELECT *, precedence = min(precedence) OVER (PARTITION BY complaint_id) AS is_newest
FROM ranked_rows
WHERE is_update
QUALIFY precedence = min(precedence) OVER (PARTITION BY complaint_id, loaded_at)
