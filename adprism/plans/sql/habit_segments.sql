-- Buyers with their rule-based segment.
-- uses: rollup_buyers
SELECT
    *,
    4 * (puja_share > 0.5)::INT + 2 * (ig_share > 0.5)::INT + (reels_share > 0.5)::INT AS segment
FROM rollup_buyers
