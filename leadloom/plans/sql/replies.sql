-- uses: keyed_messages
SELECT *, date_diff('second', lag(sent) OVER thread, sent) AS delay
FROM keyed_messages
WHERE conversation_id IS NOT NULL AND sent IS NOT NULL AND sender_key <> ''
WINDOW thread AS (PARTITION BY conversation_id ORDER BY sent, message_id)
QUALIFY sender_key <> lag(sender_key) OVER thread
