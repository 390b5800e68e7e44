SELECT company, count(*) AS complaints,
       count(*) FILTER (is_timely) AS timely_ct,
       count(*) FILTER (got_relief) AS relief_ct,
       (2000 * timely_ct + complaints) // (2 * complaints) / 10 AS timely_pct,
       (2000 * relief_ct + complaints) // (2 * complaints) / 10 AS relief_pct
FROM audited_raw_rows
WHERE received_date >= DATE '2026-05-08'
GROUP BY company
ORDER BY complaints DESC
