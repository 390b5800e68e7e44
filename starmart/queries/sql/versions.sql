-- The row that stands for each complaint in each load.
SELECT * FROM ranked_rows
QUALIFY precedence = min(precedence) OVER (PARTITION BY complaint_id, loaded_at)
