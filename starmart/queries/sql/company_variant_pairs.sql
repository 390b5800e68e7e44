-- DuckDB's levenshtein counts bytes, so it only narrows down the pairs to test by code point.
SELECT a.company_name_raw AS name_a, b.company_name_raw AS name_b,
       (a.folded != b.folded)::INT AS distance,
       a.company_name = b.company_name AS already_merged
FROM spellings a JOIN spellings b ON a.company_name_raw < b.company_name_raw
WHERE a.folded != '' AND b.folded != '' AND CASE
    WHEN abs(length(a.folded) - length(b.folded)) > 1 THEN false
    WHEN levenshtein(a.folded, b.folded) > 4 THEN false
    ELSE list_bool_or([
        left(a.folded, i) = left(b.folded, i) AND (
            a.folded[i + 2:] IN (b.folded[i + 1:], b.folded[i + 2:])
            OR a.folded[i + 1:] = b.folded[i + 2:]
        )
        FOR i IN range(length(a.folded) + 1)
    ])
END
