-- uses: timed_records
SELECT source, month,
    row_number() OVER (PARTITION BY source, month ORDER BY likes + comments DESC, profile_key)::INT
        AS place,
    profile_key, likes, comments
FROM (
    SELECT source, month, profile_key,
        sum(len(like_items))::BIGINT AS likes, sum(len(comment_items))::BIGINT AS comments
    FROM timed_records GROUP BY ALL
)
WHERE likes + comments > 0
QUALIFY place <= 10
