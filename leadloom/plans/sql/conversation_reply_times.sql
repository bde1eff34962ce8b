-- uses: replies
SELECT sender_key AS profile_key, count(*) AS replies,
    count(DISTINCT conversation_id) AS conversations,
    median(delay) AS median_seconds, max(delay) AS max_seconds
FROM replies
GROUP BY sender_key
