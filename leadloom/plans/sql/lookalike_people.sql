-- uses: post_links
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY profile_key) AS posts FROM post_links QUALIFY posts >= 5
)
SELECT a.profile_key AS key_a, b.profile_key AS key_b,
    count(*) AS shared_posts, count(*) / (a.posts + b.posts - count(*)) AS similarity
FROM sized a JOIN sized b ON a.post_urn = b.post_urn AND a.profile_key < b.profile_key
GROUP BY a.profile_key, b.profile_key, a.posts, b.posts
HAVING similarity >= 0.5
