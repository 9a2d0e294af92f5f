-- uses: build_ads_with_copy, copy_cue_flags
SELECT
    language,
    count(*) AS ads,
    count(*) FILTER (hindi_script) AS hindi_script_ads,
    avg(hindi_script::INT) AS hindi_script_share
FROM build_ads_with_copy JOIN copy_cue_flags USING (creative_id)
WHERE has_copy
GROUP BY language
