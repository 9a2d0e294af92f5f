-- uses: vote_records
WITH entries AS (
    SELECT pair_id, file_name, unnest(json_keys(votes)) AS persona_id, unnest(json_extract(votes, '$.*')) AS vote
    FROM vote_records
)
SELECT pair_id, persona_id, vote ->> 'choice' AS choice, try_cast(vote ->> 'conf' AS DOUBLE) AS conf, file_name
FROM entries
