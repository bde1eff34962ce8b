-- uses: engagement_rollup
SELECT profile_key, list_name, generate_subscripts(items, 1) - 1 AS position, unnest(items) AS item
FROM (
    SELECT profile_key, 'comment_urls' AS list_name, comment_urls AS items FROM engagement_rollup
    UNION ALL SELECT profile_key, 'comment_texts', comment_texts FROM engagement_rollup
)
