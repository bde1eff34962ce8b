-- uses: record_deliveries
SELECT record_id, source, list_filter([
    CASE WHEN coalesce(profile_key, '') = '' THEN 'no_key' END,
    CASE WHEN seen IS NULL THEN 'bad_time' END,
    CASE WHEN raw_likes <> len(like_items) THEN 'like_mismatch' END,
    CASE WHEN len(link_items) <> len(comment_items) THEN 'comment_mismatch' END,
    CASE WHEN delivery > 1 THEN 'repeat' END
], lambda problem: problem IS NOT NULL) AS problems
FROM record_deliveries
WHERE len(problems) > 0
