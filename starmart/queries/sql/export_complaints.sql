-- The whole records of accepted exports, typed, and whether their id and times are readable.
WITH texts AS (
    SELECT file_id, fetched_at, record,
           nullif(fields[list_position(names, 'Complaint ID')], '') AS complaint_id,
           nullif(fields[list_position(names, 'Date received')], '') AS date_received,
           nullif(fields[list_position(names, 'Date sent to company')], '') AS date_sent_to_company,
           nullif(fields[list_position(names, 'Product')], '') AS product,
           nullif(fields[list_position(names, 'Sub-product')], '') AS sub_product,
           nullif(fields[list_position(names, 'Issue')], '') AS issue,
           nullif(fields[list_position(names, 'Sub-issue')], '') AS sub_issue,
           nullif(fields[list_position(names, 'Tags')], '') AS tags,
           nullif(fields[list_position(names, 'Company')], '') AS company,
           nullif(fields[list_position(names, 'State')], '') AS state,
           nullif(fields[list_position(names, 'ZIP code')], '') AS zip_code,
           nullif(fields[list_position(names, 'Submitted via')], '') AS submitted_via,
           nullif(fields[list_position(names, 'Company response to consumer')], '')
               AS company_response_to_consumer,
           nullif(fields[list_position(names, 'Company public response')], '')
               AS company_public_response,
           nullif(fields[list_position(names, 'Timely response?')], '') AS timely_response,
           nullif(fields[list_position(names, 'Intake desk')], '') AS intake_desk
    FROM export_records
    WHERE header_ok AND is_whole AND NOT is_header
)
SELECT * REPLACE (
           try_cast(complaint_id AS BIGINT) AS complaint_id,
           try_cast(date_received AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS date_received,
           try_cast(date_sent_to_company AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS date_sent_to_company
       ),
       (complaint_id IS NULL
        OR complaint_id SIMILAR TO '[+-]?\d+' AND try_cast(complaint_id AS BIGINT) IS NOT NULL)
       AND list_bool_and([
           t IS NULL OR try_cast(t AS TIMESTAMPTZ) IS NOT NULL
               AND t SIMILAR TO '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)'
           FOR t IN [date_received, date_sent_to_company]
       ]) AS is_good
FROM texts
