-- Every profile URL of any table, with its last segment.
SELECT url, string_split(rtrim(url, '/'), '/')[-1] AS segment
FROM (
    SELECT profile_url AS url FROM engagements
    UNION SELECT crm_url FROM crm_people
    UNION SELECT sender_url FROM messages
    UNION SELECT recipient_urls FROM messages
    UNION SELECT trim(unnest(string_split(recipient_urls, ',')), ' ') FROM messages
)
WHERE url IS NOT NULL
