SELECT s.*, count(*) FILTER (q.status = 'fail') AS failed_checks
FROM relation_sizes s JOIN quality_report q USING (relation)
WHERE relation != 'raw_complaints'
GROUP BY ALL
