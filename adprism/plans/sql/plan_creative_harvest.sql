-- uses: append_creatives
WITH lines AS (
    SELECT account_id, creative_id, [0, seq, 0] AS place FROM ad_creative_map
    UNION ALL
    SELECT account_id, record ->> 'creative_id', [1, export_id, place] FROM export_records
    WHERE log_name = 'ad_map' AND is_first AND id NOT IN (SELECT ad_id FROM ad_creative_map)
),
queue AS (
    SELECT account_id, creative_id, row_number() OVER (PARTITION BY account_id ORDER BY min(place)) AS turn
    FROM lines
    WHERE creative_id <> '' AND creative_id NOT IN (SELECT id FROM append_creatives)
    GROUP BY account_id, creative_id
),
batches AS (
    SELECT account_id, (turn + 99) // 100 AS batch_no, list(creative_id ORDER BY turn) AS ids FROM queue GROUP BY ALL
),
accounts AS (SELECT account_id, count(DISTINCT nullif(creative_id, '')) AS mapped FROM lines GROUP BY account_id)
SELECT
    account_id,
    coalesce(batch_no, 0) AS batch_no,
    coalesce(ids, []) AS creative_ids,
    coalesce(sum(len(ids)) OVER (PARTITION BY account_id), 0)::BIGINT AS remaining,
    mapped
FROM accounts LEFT JOIN batches USING (account_id)
