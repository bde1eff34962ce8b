-- uses: keyed_records
SELECT record_id, kind, (generate_subscripts(items, 1) - 1)::INT AS position,
    profile_key, source, unnest(items) AS item, seen_at
FROM (
    SELECT *, 'like' AS kind, like_items AS items FROM keyed_records
    UNION ALL SELECT *, 'comment', comment_items FROM keyed_records
)
