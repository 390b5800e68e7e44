-- The staged rows of all loads; among a complaint's rows, a lower precedence wins.
SELECT *, row_number() OVER (
    PARTITION BY complaint_id
    ORDER BY loaded_at DESC, received_date DESC, sent_to_company_date DESC, product DESC,
             sub_product DESC, issue DESC, sub_issue DESC, tags DESC, company_name_raw DESC,
             state_code DESC, zip_code DESC, submission_channel DESC, company_response DESC,
             company_public_response DESC, is_timely_response DESC
) AS precedence
FROM labelled_rows
