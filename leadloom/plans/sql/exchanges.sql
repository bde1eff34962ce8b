-- One-to-one messages between two different, known people.
-- uses: keyed_messages
SELECT * FROM keyed_messages
WHERE NOT contains(recipient_urls, ',')
    AND sender_key <> '' AND recipient_key <> '' AND sender_key <> recipient_key
