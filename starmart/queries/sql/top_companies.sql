SELECT (row_number() OVER (ORDER BY complaint_count DESC, company_name))::INT AS company_rank,
       * EXCLUDE (company_key)
FROM company_scorecard
QUALIFY company_rank <= 15
