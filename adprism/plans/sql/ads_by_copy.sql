-- The ads that have text, keyed by that text without white space at its ends.
-- uses: build_ads_with_copy
SELECT *, regexp_replace(copy_body, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS copy_key
FROM build_ads_with_copy
WHERE has_copy
