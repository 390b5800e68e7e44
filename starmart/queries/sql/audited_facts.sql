-- The facts in the audit's scope.
SELECT * FROM facts
WHERE received_date >= DATE '2026-05-06'
  AND product IN ('Credit file', 'Home loan', 'Everyday account')
