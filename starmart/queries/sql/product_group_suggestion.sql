WITH products AS (
    SELECT product, issue, count(*) / sqrt(sum(count(*) ** 2) OVER (PARTITION BY product)) AS weight
    FROM facts
    WHERE product IS NOT NULL AND product_group IS NULL AND issue IS NOT NULL
    GROUP BY product, issue
),
mapped AS (
    SELECT product_group, issue,
           count(*) / sqrt(sum(count(*) ** 2) OVER (PARTITION BY product_group)) AS weight
    FROM facts
    WHERE product_group IS NOT NULL AND issue IS NOT NULL
    GROUP BY product_group, issue
),
best AS (
    SELECT product, product_group AS suggested_group, fsum(p.weight * m.weight) AS similarity
    FROM products p JOIN mapped m USING (issue)
    GROUP BY product, product_group
    QUALIFY row_number() OVER (
        PARTITION BY product ORDER BY round(similarity, 12) DESC, product_group
    ) = 1
)
SELECT product, complaint_count, suggested_group, similarity
FROM unmapped_products LEFT JOIN best USING (product)
