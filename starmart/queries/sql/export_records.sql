-- Every record of the archived exports, the headers included, cut into fields.
WITH lines AS (
    SELECT file_id, fetched_at, body SIMILAR TO '(?s)\r?\n.*' AS starts_blank,
           regexp_extract_all(body, '(?:[^"\n]|"[^"]*(?:"|$))+\n?') AS texts
    FROM export_files
),
records AS (
    SELECT * EXCLUDE (texts), generate_subscripts(texts, 1) = 1 AS is_header,
           regexp_replace(unnest(texts), '\r?\n$', '') AS record
    FROM lines
),
cut AS (
    SELECT *, [
        if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
        FOR f IN regexp_extract_all(record || ',', '((?:[^",]|"[^"]*")*),', 1)
    ] AS fields
    FROM records
    WHERE is_header OR record != ''
),
named AS (
    SELECT *, any_value(fields) FILTER (is_header) OVER (PARTITION BY file_id) AS names FROM cut
)
SELECT file_id, fetched_at, is_header, record, names, fields,
       NOT starts_blank AND list_has_all(names, (SELECT list(header_name) FROM required_headers))
           AS header_ok,
       len(fields) = len(names) AND regexp_full_match(record, '(?:[^"]|"[^"]*")*') AS is_whole
FROM named
