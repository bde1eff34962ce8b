SELECT direction, profile, arg_max(name, message_id) AS name,
    count(conversation_id) AS message_count, max(sent_at) AS last_at,
    rank() OVER (PARTITION BY direction ORDER BY count(conversation_id) DESC) AS place
FROM (
    SELECT *, 'sent' AS direction, sender_url AS profile, sender_name AS name FROM messages
    UNION ALL SELECT *, 'received', recipient_urls, recipient_name FROM messages
)
WHERE profile IS NOT NULL
GROUP BY direction, profile
