-- uses: keyed_records
SELECT post_urn, count(*) FILTER (liked) AS likes, count(*) FILTER (NOT liked) AS comments,
    count(DISTINCT profile_key) FILTER (liked) AS likers,
    count(DISTINCT profile_key) FILTER (NOT liked) AS commenters,
    count(DISTINCT profile_key) AS people,
    min(seen)::DATE AS first_seen_on, max(seen)::DATE AS last_seen_on
FROM (
    SELECT profile_key, seen, true AS liked, unnest(liked_posts) AS post_urn FROM keyed_records
    UNION ALL SELECT profile_key, seen, false, unnest(commented_posts) FROM keyed_records
)
GROUP BY post_urn
