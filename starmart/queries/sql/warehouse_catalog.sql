WITH phases(phase) AS (VALUES ('built'), ('reloaded')),
feeds(relation, object_type) AS (VALUES ('raw_complaints', 'table'), ('stage_complaints', 'view'))
SELECT phase, relation, object_type, count(loaded_at) AS row_count,
       max(loaded_at) AS newest_loaded_at
FROM phases CROSS JOIN feeds
LEFT JOIN cleaned_rows
    ON (phase = 'reloaded' OR NOT is_update) AND (object_type = 'table' OR is_staged)
GROUP BY ALL
UNION ALL
SELECT phase, relation, 'table', row_count, NULL
FROM relation_sizes CROSS JOIN phases
WHERE relation NOT IN (SELECT relation FROM feeds)
