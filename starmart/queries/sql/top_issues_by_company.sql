SELECT company_name,
       (row_number() OVER (PARTITION BY company_name ORDER BY count(*) DESC, issue))::INT
           AS issue_rank,
       issue, count(*) AS complaint_count,
       count(*) / sum(count(*)) OVER (PARTITION BY company_name) AS share
FROM facts
WHERE company_name IS NOT NULL AND issue IS NOT NULL AND received_date >= DATE '2025-08-06'
GROUP BY company_name, issue
QUALIFY issue_rank <= 3
