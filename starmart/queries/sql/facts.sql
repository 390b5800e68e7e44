-- The staged rows of the full load, labelled.
SELECT * FROM labelled_rows WHERE NOT is_update
