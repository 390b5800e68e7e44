-- Each company spelling with its canonical name, volume and folded form.
SELECT company_name_raw, company_name, count(*) AS complaint_count,
       regexp_replace(upper(company_name_raw), '[^\p{L}\p{Nd}]', '', 'g') AS folded
FROM facts
WHERE company_name_raw IS NOT NULL
GROUP BY ALL
