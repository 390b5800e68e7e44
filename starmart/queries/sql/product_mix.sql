SELECT product_group, count(state_name) AS complaint_count,
       complaint_count / nullif(sum(complaint_count) OVER (), 0) AS share
FROM facts LEFT JOIN jurisdictions USING (state_code)
WHERE product_group IS NOT NULL
GROUP BY product_group
