-- Every row of the full load and of the later loads, cleaned, and whether staging keeps it.
WITH delivered AS (
    SELECT *, false AS is_update FROM raw_complaints
    UNION ALL
    SELECT *, true FROM complaint_updates
),
trimmed AS (
    SELECT complaint_id, date_received, date_sent_to_company, timely_response, loaded_at, is_update,
           nullif(regexp_replace(COLUMNS(* EXCLUDE (
               complaint_id, date_received, date_sent_to_company, timely_response, loaded_at,
               is_update
           )), '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS "\0"
    FROM delivered
)
SELECT complaint_id::VARCHAR AS complaint_id,
       (date_received AT TIME ZONE 'UTC')::DATE AS received_date,
       (date_sent_to_company AT TIME ZONE 'UTC')::DATE AS sent_to_company_date,
       product, sub_product, issue, sub_issue, tags,
       company AS company_name_raw,
       if(upper(state) = 'UNITED STATES MINOR OUTLYING ISLANDS', 'UM', nullif(upper(state), 'NONE'))
           AS state_code,
       zip_code,
       submitted_via AS submission_channel,
       company_response_to_consumer AS company_response,
       company_public_response,
       timely_response AS is_timely_response,
       loaded_at AT TIME ZONE 'UTC' AS loaded_at,
       is_update,
       (complaint_id IS NOT NULL AND received_date >= DATE '2020-01-01') IS TRUE AS is_staged
FROM trimmed
