-- uses: append_creatives
SELECT
    account_id,
    count(creative_id) AS mapped,
    count(*) FILTER (NOT is_new) AS held_before,
    count(*) FILTER (is_new) AS fetched,
    mapped - held_before - fetched AS remaining,
    remaining = 0 AS done
FROM (SELECT DISTINCT account_id, nullif(creative_id, '') AS creative_id FROM ad_creative_map)
LEFT JOIN append_creatives ON id = creative_id
GROUP BY account_id
