-- uses: keyed_records
SELECT profile_key,
    CASE WHEN ids IS NULL THEN 'new' WHEN scraped IS NULL THEN 'stale' ELSE 'matched' END AS state,
    coalesce(scraped, 0) AS records,
    coalesce(len(ids), 0) AS contact_rows,
    ids[-1] AS row_id,
    coalesce(ids[:-2], []) AS shadowed_row_ids,
    coalesce(tag_texts > 1, false) AS tags_conflict
FROM (SELECT profile_key, count(*) AS scraped FROM keyed_records GROUP BY ALL)
FULL JOIN (
    SELECT profile_key, list(row_id ORDER BY row_id) AS ids,
        count(DISTINCT nullif(tags, '')) AS tag_texts
    FROM contacts GROUP BY ALL
) USING (profile_key)
WHERE profile_key <> ''
