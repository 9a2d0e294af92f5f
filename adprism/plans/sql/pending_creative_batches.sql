WITH mapped AS (
    SELECT account_id, creative_id, min(seq) AS seq, creative_id NOT IN (SELECT id FROM creatives) AS pending
    FROM ad_creative_map
    WHERE creative_id <> ''
    GROUP BY account_id, creative_id
),
accounts AS (
    SELECT account_id, count(*) FILTER (pending) AS remaining, count(creative_id) AS mapped
    FROM (SELECT DISTINCT account_id FROM ad_creative_map) LEFT JOIN mapped USING (account_id)
    GROUP BY account_id
),
queue AS (
    SELECT
        account_id,
        creative_id,
        row_number() OVER (PARTITION BY account_id ORDER BY seq) AS place
    FROM mapped
    WHERE pending
)
SELECT
    account_id,
    coalesce(place, 0) AS queue_position,
    ceil(queue_position / 100)::BIGINT AS batch_no,
    creative_id, remaining, accounts.mapped
FROM accounts LEFT JOIN queue USING (account_id)
