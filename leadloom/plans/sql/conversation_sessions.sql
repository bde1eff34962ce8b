-- uses: keyed_messages
SELECT conversation_id, min(sent) AS started_at, max(sent) AS ended_at, count(*) AS message_count,
    count(DISTINCT nullif(sender_key, '')) AS senders
FROM (
    SELECT *,
        count(*) FILTER (opens) OVER (PARTITION BY conversation_id ORDER BY sent) AS session_no
    FROM (
        SELECT *, sent > lag(sent) OVER (PARTITION BY conversation_id ORDER BY sent)
            + INTERVAL 30 MINUTE AS opens
        FROM keyed_messages
        WHERE conversation_id IS NOT NULL AND sent IS NOT NULL
    )
)
GROUP BY conversation_id, session_no
