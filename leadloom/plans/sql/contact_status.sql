-- uses: keyed_records, keyed_messages
SELECT profile_key, connected_since, first_message_on,
    connected_since IS NOT NULL OR first_message_on IS NOT NULL AS contacted
FROM (SELECT DISTINCT profile_key FROM keyed_records)
LEFT JOIN (
    SELECT profile_key, min(connected_on) AS connected_since FROM connections GROUP BY ALL
) USING (profile_key)
LEFT JOIN (
    SELECT profile_key, min(sent)::DATE AS first_message_on
    FROM (
        SELECT unnest([sender_key, recipient_key]) AS profile_key, sent
        FROM keyed_messages WHERE NOT contains(recipient_urls, ',')
    )
    GROUP BY ALL
) USING (profile_key)
