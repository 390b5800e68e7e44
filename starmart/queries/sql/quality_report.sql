SELECT * FROM checks_staging
UNION ALL
SELECT * FROM checks_lookups
UNION ALL
SELECT * FROM checks_dimensions
UNION ALL
SELECT * FROM checks_fact
UNION ALL
SELECT * FROM checks_reports
