SELECT received_date, product_group, count(DISTINCT complaint_id) AS complaint_count
FROM facts
GROUP BY ALL
