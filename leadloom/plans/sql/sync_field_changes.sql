-- uses: engagement_sync
WITH cells AS (
    SELECT * FROM (
        SELECT is_new, row_id, profile_key, COLUMNS(* EXCLUDE (
            is_new, row_id, profile_key, comment_urls, comment_texts, score, tags))::VARCHAR
        FROM (SELECT *, false AS is_new FROM contacts UNION ALL SELECT *, true FROM engagement_sync)
    ) UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (is_new, row_id, profile_key))))
)
SELECT row_id, column_name, a.profile_key, a.value AS old_value, b.value AS new_value,
    CASE WHEN a.value IS NULL THEN 'filled' WHEN b.value IS NULL THEN 'erased'
        ELSE 'replaced' END AS change
FROM cells a JOIN cells b USING (row_id, column_name)
WHERE NOT a.is_new AND b.is_new AND a.value IS DISTINCT FROM b.value
