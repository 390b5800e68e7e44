SELECT DISTINCT company_name_raw, company_name FROM facts WHERE company_name_raw IS NOT NULL
