-- uses: keyed_records
SELECT profile_key, source, len(liked) AS posts_liked, len(commented) AS posts_commented,
    len(list_intersect(liked, commented)) AS posts_both, active_days
FROM (
    SELECT profile_key, source,
        list_distinct(flatten(list(liked_posts))) AS liked,
        list_distinct(flatten(list(commented_posts))) AS commented,
        count(DISTINCT seen::DATE) AS active_days
    FROM keyed_records GROUP BY ALL
)
