-- uses: first_creatives, export_records
SELECT *, false AS is_new FROM first_creatives
UNION ALL
SELECT
    id, record ->> 'name', record ->> 'object_type', record ->> 'body', record ->> 'title',
    record ->> 'call_to_action_type', record ->> 'video_id', record ->> 'image_url', record ->> 'link_url',
    record ->> 'status', true
FROM export_records
WHERE log_name = 'creatives' AND is_first AND id NOT IN (SELECT id FROM creatives)
