-- uses: message_summary, url_keys
SELECT profile_key, sum(messages_sent)::BIGINT AS messages_sent, max(last_sent) AS last_sent,
    sum(messages_received)::BIGINT AS messages_received, max(last_received) AS last_received,
    count(*) AS summary_rows
FROM message_summary JOIN url_keys ON url = profile
GROUP BY profile_key
