-- uses: exchanges
SELECT decision_id, profile_key, o.message_id, o.sent AS messaged_at, min(r.sent) AS replied_at,
    CASE WHEN o.sent IS NULL THEN 'not_messaged' WHEN min(r.sent) IS NULL THEN 'no_reply'
        ELSE 'replied' END AS outcome
FROM (
    FROM dispositions LEFT JOIN exchanges
        ON recipient_key = profile_key AND sent BETWEEN decided_at AND decided_at + INTERVAL 14 DAY
    WHERE status = 'outreach' AND profile_key <> ''
    QUALIFY row_number() OVER (PARTITION BY decision_id ORDER BY sent, message_id) = 1
) o
LEFT JOIN exchanges r
    ON r.sender_key = profile_key AND r.recipient_key = o.sender_key AND r.sent > o.sent
GROUP BY decision_id, profile_key, o.message_id, o.sent
