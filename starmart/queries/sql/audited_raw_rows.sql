-- The uncleaned rows in the audit's scope.
SELECT company,
       (date_received AT TIME ZONE 'UTC')::DATE AS received_date,
       timely_response = 'Yes' AS is_timely,
       company_response_to_consumer
           IN ('Closed with monetary relief', 'Closed with non-monetary relief') AS got_relief
FROM raw_complaints
WHERE received_date >= DATE '2026-05-06'
  AND product IN ('Credit file', 'Home loan', 'Everyday account')
