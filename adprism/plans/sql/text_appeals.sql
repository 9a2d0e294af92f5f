-- Every persona's appeal for every text, in tenths, with weights in millionths.
-- uses: text_attributes
SELECT
    text,
    id AS persona_id,
    (weight_users * 1000000)::BIGINT AS user_weight,
    (weight_revenue * 1000000)::BIGINT AS revenue_weight,
    coalesce(list_sum(list_transform(fired, lambda flag: creative_lifts[flag])), 0) AS lift,
    round(1000 / (1 + exp(-1.2 * lift / 100)))::BIGINT AS tenths
FROM text_attributes, personas
