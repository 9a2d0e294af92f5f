-- The patterns are the keywords of each customer need, in order of precedence.
-- uses: build_ads_master
SELECT
    ad_id,
    CASE
        WHEN regexp_matches(names, 'baglamukhi|shatru|enem|court|victory') THEN 'enemies_court'
        WHEN regexp_matches(names, 'varahi|matrika|laxmi|lakshmi|wealth|property|land') THEN 'wealth_property'
        WHEN regexp_matches(names, 'bhairav|kaal|black ?magic|kala ?jadu|protection') THEN 'protection_blackmagic'
        WHEN regexp_matches(names, 'santan|putra|kameshti') THEN 'children'
        WHEN regexp_matches(names, 'rahu|shani|navgrah|mahadasha|career') THEN 'career_luck'
        WHEN regexp_matches(names, 'mrityunjaya|health|rog|arogya|dhanvantari') THEN 'health'
        WHEN regexp_matches(names, 'vivah|marriage|mangal ?dosh|katyayani|kundli ?match') THEN 'marriage'
        WHEN regexp_matches(names, 'pitru|shradh|narayan ?bali|tarpan') THEN 'ancestors_peace'
        WHEN regexp_matches(names, 'rudrabhishek|jaap|abhishek|shaktipeeth|chadhawa|chadawa') THEN 'generic_devotion'
        ELSE 'other'
    END AS theme
FROM (SELECT ad_id, lower(concat(ad_name, ' ', campaign)) AS names FROM build_ads_master)
