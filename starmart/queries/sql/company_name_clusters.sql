WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([name_a, name_b]) AS source, unnest([name_b, name_a]) AS target
    FROM company_variant_pairs
    UNION
    SELECT a.company_name_raw, b.company_name_raw
    FROM spellings a JOIN spellings b USING (company_name)
),
reached AS (
    SELECT * FROM links
    UNION
    SELECT r.source, l.target FROM reached r JOIN links l ON l.source = r.target
)
SELECT s.company_name_raw, s.complaint_count,
       first(target ORDER BY m.complaint_count DESC, target) AS cluster_name,
       count(*) AS cluster_size, sum(m.complaint_count)::BIGINT AS cluster_complaints
FROM reached
JOIN spellings s ON s.company_name_raw = source
JOIN spellings m ON m.company_name_raw = target
GROUP BY ALL
