SELECT state_code, state_name, population, count(product_group) AS complaint_count,
       (complaint_count * 20000000 + abs(population)) // nullif(2 * population::BIGINT, 0) / 100
           AS complaints_per_100k
FROM jurisdictions LEFT JOIN facts USING (state_code)
GROUP BY 1, 2, 3
