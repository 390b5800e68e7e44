SELECT relation, subject, bad_value, count(*) AS row_count
FROM (
    SELECT 'stage_complaints', 'submission_channel', submission_channel FROM facts
    WHERE submission_channel NOT IN (
        'Web', 'Phone', 'Referral', 'Postal mail', 'Fax', 'Email', 'Web Referral'
    )
    UNION ALL
    SELECT 'fct_complaints', 'response_bucket', response_bucket FROM facts
    WHERE response_bucket NOT IN (SELECT * FROM response_buckets)
    UNION ALL
    SELECT 'jurisdictions', 'census_region', census_region FROM jurisdictions
    WHERE census_region NOT IN ('Northeast', 'Midwest', 'South', 'West')
    UNION ALL
    SELECT 'jurisdictions', 'jurisdiction_type', jurisdiction_type FROM jurisdictions
    WHERE jurisdiction_type NOT IN (
        'state', 'district', 'territory', 'freely_associated_state', 'military'
    )
) AS outside(relation, subject, bad_value)
GROUP BY ALL
