SELECT row_limit, rows_qualified,
       least(nullif(row_limit, 0), rows_qualified) AS rows_loaded
FROM (VALUES (50), (0)) AS runs(row_limit),
     (SELECT count(*) AS rows_qualified FROM load_export WHERE date_received >= DATE '2026-07-01')
