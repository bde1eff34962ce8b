-- uses: keyed_messages, url_keys
SELECT profile_key, count(*) AS group_messages, count(DISTINCT conversation_id) AS conversations,
    count(DISTINCT nullif(sender_key, '')) AS senders, max(group_size)::INT AS largest_group
FROM (
    SELECT *, count(*) OVER (PARTITION BY message_id) AS group_size
    FROM (
        SELECT DISTINCT message_id, conversation_id, sender_key, profile_key
        FROM (
            SELECT *, trim(unnest(string_split(recipient_urls, ',')), ' ') AS url
            FROM keyed_messages WHERE contains(recipient_urls, ',')
        ) JOIN url_keys USING (url)
        WHERE profile_key <> ''
    )
)
GROUP BY profile_key
