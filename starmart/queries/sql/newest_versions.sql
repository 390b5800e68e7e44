-- The row that stands for each complaint after all loads.
SELECT * FROM ranked_rows WHERE precedence = 1
