SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM (
    SELECT 'raw_complaints', 'unique', 'complaint_id', count(v)
    FROM (SELECT complaint_id AS v FROM raw_complaints GROUP BY v HAVING count(*) > 1)
    UNION ALL
    SELECT 'stage_complaints', 'unique', 'complaint_id', count(v)
    FROM (SELECT complaint_id AS v FROM stage_complaints GROUP BY v HAVING count(*) > 1)
    UNION ALL
    SELECT 'response_flags', 'unique', 'complaint_id', count(v)
    FROM (SELECT complaint_id AS v FROM response_flags GROUP BY v HAVING count(*) > 1)
    UNION ALL
    SELECT 'canonical_company_names', 'unique', 'company_name_raw', count(v)
    FROM (SELECT company_name_raw AS v FROM canonical_company_names GROUP BY v HAVING count(*) > 1)
    UNION ALL
    SELECT 'date_spine', 'unique', 'date_day', count(v)
    FROM (SELECT date_day AS v FROM date_spine GROUP BY v HAVING count(*) > 1)
    UNION ALL
    SELECT 'stage_complaints', 'accepted_values', 'submission_channel', count(*)
    FROM unaccepted_values WHERE subject = 'submission_channel'
    UNION ALL
    SELECT 'raw_complaints', 'not_null', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*)) FROM (SELECT
            complaint_id
        FROM raw_complaints)
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'stage_complaints', 'not_null', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*)) FROM (SELECT
            complaint_id, received_date
        FROM stage_complaints)
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'response_flags', 'not_null', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*)) FROM (SELECT
            complaint_id
        FROM response_flags)
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'canonical_company_names', 'not_null', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*)) FROM (SELECT
            company_name_raw, company_name
        FROM canonical_company_names)
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'date_spine', 'not_null', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*)) FROM (SELECT
            date_day
        FROM date_spine)
    ) ON COLUMNS(*))
) AS results(relation, check_name, subject, failures)
