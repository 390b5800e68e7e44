WITH kept AS (
    SELECT *, avg((got_relief IS TRUE)::INT) OVER peers AS peer_relief,
           avg((is_timely IS TRUE)::INT) OVER peers AS peer_timely
    FROM facts
    WHERE company_name IS NOT NULL AND product IS NOT NULL AND received_date >= DATE '2025-08-06'
    WINDOW peers AS (PARTITION BY product, sub_product)
)
SELECT company_name, count(*) AS complaint_count,
       count(*) FILTER (got_relief) AS relief_count, fsum(peer_relief) AS expected_relief,
       relief_count / nullif(expected_relief, 0) AS relief_index,
       count(*) FILTER (is_timely) AS timely_count, fsum(peer_timely) AS expected_timely,
       timely_count / nullif(expected_timely, 0) AS timely_index
FROM kept
GROUP BY company_name
