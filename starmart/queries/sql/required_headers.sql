-- The headers that every export must carry.
SELECT unnest([
    'Complaint ID', 'Date received', 'Date sent to company', 'Product', 'Sub-product', 'Issue',
    'Sub-issue', 'Tags', 'Company', 'State', 'ZIP code', 'Submitted via',
    'Company response to consumer', 'Company public response', 'Timely response?',
    'Consumer complaint narrative'
]) AS header_name
