SELECT product, count(*) AS complaint_count, count(DISTINCT product_key) AS dimension_rows,
       min(received_date) AS first_received, max(received_date) AS last_received
FROM facts
WHERE product IS NOT NULL AND product_group IS NULL
GROUP BY product
