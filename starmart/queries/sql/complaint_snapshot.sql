WITH changes AS (
    SELECT *,
           [company_name_raw, product, state_code, company_response, is_timely_response] AS tracked
    FROM versions
    QUALIFY tracked IS DISTINCT FROM (
        lag(tracked) OVER (PARTITION BY complaint_id ORDER BY loaded_at)
    )
)
SELECT complaint_id, (row_number() OVER in_order)::INT AS version_number,
       company_name_raw, product, state_code, company_response, is_timely_response,
       loaded_at AS valid_from, lead(loaded_at) OVER in_order AS valid_to,
       valid_to IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY complaint_id ORDER BY loaded_at)
