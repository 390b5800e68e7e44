SELECT day::DATE AS date_day,
       year(day) AS year_number,
       month(day) AS month_number,
       make_date(year_number, month_number, 1) AS month_start_date,
       make_date(year_number, 3 * quarter(day) - 2, 1) AS quarter_start_date,
       left(day::VARCHAR, 7) AS year_month,
       isodow(day) > 5 AS is_weekend
FROM generate_series(DATE '2020-01-01', DATE '2026-08-06', INTERVAL 1 DAY) AS days(day)
