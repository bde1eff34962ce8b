-- Every engagement record with its key, instant, items and posts.
-- uses: url_keys
SELECT * EXCLUDE (lists, posts),
    lists[1] AS like_items, lists[2] AS link_items, lists[3] AS comment_items,
    posts[1] AS liked_posts, posts[2] AS commented_posts
FROM (
    SELECT e.*, profile_key,
        CASE WHEN seen_at NOT LIKE '0000%' AND regexp_full_match(
                seen_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?Z')
            THEN try_cast(rtrim(seen_at, 'Z') AS TIMESTAMP) END AS seen,
        length(posts_url) - length(replace(posts_url, '|', '')) + 1 AS raw_likes,
        list_transform([posts_url, comment_url, comments], lambda text: list_filter(
            list_transform(string_split(coalesce(text, ''), '|'), lambda piece:
                regexp_replace(piece, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')),
            lambda item: item <> '')) AS lists,
        list_transform([posts_url, comment_url], lambda text: list_filter(
            list_transform(string_split(coalesce(text, ''), '|'), lambda piece:
                regexp_extract(piece, 'urn:li:(ugcPost|activity):[0-9]+')),
            lambda post: post <> '')) AS posts
    FROM engagements e LEFT JOIN url_keys ON url = profile_url
)
