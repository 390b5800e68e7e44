SELECT company_name, count(*) AS open_count,
       count(*) FILTER (age < 16) AS days_0_15,
       count(*) FILTER (age >= 16 AND age < 61) AS days_16_60,
       count(*) FILTER (age >= 61) AS days_over_60,
       count(*) - count(days_to_company) AS unsent_count,
       max(age) AS oldest_days
FROM (SELECT *, DATE '2026-08-06' - received_date AS age FROM facts)
WHERE response_bucket = 'in_progress' AND age >= 0
GROUP BY company_name
