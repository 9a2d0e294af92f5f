-- uses: build_ads_master, first_ad_mappings, first_creatives
SELECT
    ad.*,
    mapping.creative_id,
    mapping.created_time,
    creative.body AS copy_body,
    creative.title AS copy_title,
    creative.call_to_action_type,
    creative.object_type,
    creative.name AS creative_name,
    creative.status AS creative_status,
    coalesce(regexp_matches(creative.body, '[^\pZ\t-\r\x1c-\x1f\x85]'), false) AS has_copy,
    length(creative.body) AS copy_len
FROM build_ads_master AS ad
LEFT JOIN first_ad_mappings AS mapping USING (ad_id)
LEFT JOIN first_creatives AS creative ON creative.id = mapping.creative_id
