-- uses: url_keys
SELECT url, segment, profile_key, count(*) AS uses,
    count(*) OVER (PARTITION BY profile_key) AS spellings
FROM (
    SELECT profile_url AS url FROM engagements
    UNION ALL SELECT sender_url FROM messages
    UNION ALL SELECT crm_url FROM crm_people
) JOIN url_keys USING (url)
GROUP BY url, segment, profile_key
