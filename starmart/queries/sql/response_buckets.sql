SELECT unnest([
    'explanation_only', 'in_progress', 'nonmonetary_relief', 'monetary_relief', 'other',
    'no_response'
]) AS response_bucket
