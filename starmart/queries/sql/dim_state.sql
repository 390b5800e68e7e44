SELECT *, population IS NULL AS is_unpopulated FROM jurisdictions
