-- uses: keyed_messages
WITH used AS (
    FROM keyed_messages WHERE conversation_id IS NOT NULL AND sent IS NOT NULL AND sender_key <> ''
)
SELECT conversation_id, min(sender_key) AS sender_key,
    last(recipient_urls ORDER BY sent, message_id) AS recipient_urls,
    count(*) AS message_count, min(sent) AS first_sent_at, max(sent) AS last_sent_at,
    (date_diff('second', max(sent), (SELECT max(sent) FROM used)) // 86400)::INT AS waiting_days
FROM used
GROUP BY conversation_id
HAVING count(DISTINCT used.sender_key) = 1
