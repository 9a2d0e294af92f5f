-- Every text that a query measures: bodies as they are and stripped, and drafts.
SELECT coalesce(body, '') AS text FROM creatives
UNION
SELECT regexp_replace(body, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') FROM creatives
UNION
SELECT coalesce(copy, '') FROM copy_drafts
