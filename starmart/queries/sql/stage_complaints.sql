SELECT * EXCLUDE (is_update, is_staged) FROM cleaned_rows WHERE is_staged AND NOT is_update
