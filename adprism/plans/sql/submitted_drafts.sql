-- Each draft that has text, once.
SELECT DISTINCT * FROM copy_drafts WHERE regexp_matches(copy, '[^\pZ\t-\r\x1c-\x1f\x85]')
