-- uses: url_keys
SELECT m.*, s.profile_key AS sender_key, r.profile_key AS recipient_key,
    CASE WHEN sent_at NOT LIKE '0000%' AND regexp_full_match(
            sent_at, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d UTC')
        THEN try_cast(left(sent_at, 19) AS TIMESTAMP) END AS sent
FROM messages m
LEFT JOIN url_keys s ON s.url = sender_url
LEFT JOIN url_keys r ON r.url = recipient_urls
