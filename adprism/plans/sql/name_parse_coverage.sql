-- uses: build_ads_master
WITH counts AS (
    SELECT count(*) AS ads, count(COLUMNS('^(hook_theme|language|format|version|copy_variant|creator)$'))
    FROM build_ads_master
)
SELECT attribute, ads, parsed, parsed / nullif(ads, 0) AS share
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (ads)) INTO NAME attribute VALUE parsed)
