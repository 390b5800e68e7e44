WITH RECURSIVE pages AS (
    SELECT *, dense_rank() OVER (ORDER BY text) AS page FROM documents
), texts AS (
    SELECT DISTINCT page, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM pages
), sets AS (
    SELECT page, list_distinct(list_transform(
        range(least(len(words), greatest(len(words) - 4, 1))),
        lambda place: array_to_string(words[place + 1 : place + 5], ' ')
    )) AS shingles
    FROM texts
), members AS (
    SELECT page, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.page, b.page AS other_page
    FROM members AS a JOIN members AS b USING (shingle)
    WHERE a.page != b.page
    GROUP BY a.page, b.page, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT page, page AS other_page FROM sets
    UNION
    SELECT reached.page, links.other_page FROM reached JOIN links ON links.page = reached.other_page
), grouped AS (
    SELECT *
    FROM pages
    JOIN (SELECT page, min(other_page) AS group_id FROM reached GROUP BY page) USING (page)
), lines AS (
    SELECT
        *,
        trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13) || chr(160)) AS wording,
        len(regexp_extract_all(wording, '[^\x20\x09-\x0D]+')) AS words
    FROM (
        SELECT
            doc_id, source, page, group_id,
            generate_subscripts(parts, 1) AS place, unnest(parts) AS line
        FROM (SELECT *, string_split(text, chr(10)) AS parts FROM grouped WHERE text != '')
    )
), sites AS (
    SELECT source, count(DISTINCT group_id) AS total FROM grouped GROUP BY source
), counted AS (
    SELECT
        lines.*,
        total,
        count(DISTINCT group_id) OVER (PARTITION BY lines.source, wording) AS holders,
        wording != '' AND holders >= 3 AND holders / total > 0.01 AS is_repeated
    FROM lines JOIN sites ON lines.source IS NOT DISTINCT FROM sites.source
), weighed AS (
    SELECT *, 2 * sum(if(is_repeated, words, 0)) OVER whole <= sum(words) OVER whole AS is_own
    FROM counted
    WINDOW whole AS (PARTITION BY source, page)
), judged AS (
    SELECT
        *,
        count(DISTINCT if(is_own, group_id, NULL)) OVER (PARTITION BY source, wording) AS own,
        is_repeated AND (2 * own >= holders OR own >= 3 AND own / total > 0.01) AS is_boilerplate
    FROM weighed
)
SELECT
    doc_id,
    documents.source,
    coalesce(
        string_agg(line, chr(10) ORDER BY place) FILTER (WHERE NOT is_boilerplate), left(text, 0)
    ) AS text,
    CAST(count(line) AS INTEGER) AS n_lines,
    CAST(count(*) FILTER (WHERE is_boilerplate) AS INTEGER) AS n_removed
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id, documents.source, documents.text
