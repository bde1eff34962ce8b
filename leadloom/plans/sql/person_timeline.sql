-- uses: timed_records, keyed_messages, crm_match, keyed_crm
SELECT profile_key,
    row_number() OVER (PARTITION BY profile_key ORDER BY happened_at, turn, ref_id) AS event_no,
    happened_at, kind, ref_id, detail
FROM (
    SELECT DISTINCT profile_key, connected_on::TIMESTAMP AS happened_at, 1 AS turn,
        'connected' AS kind, NULL::BIGINT AS ref_id, NULL::VARCHAR AS detail
    FROM connections
    UNION ALL SELECT profile_key, seen, 2, 'engagement', record_id, source FROM timed_records
    UNION ALL SELECT sender_key, sent, 3, 'message_sent', message_id, conversation_id
    FROM keyed_messages WHERE recipient_urls NOT LIKE '%,%'
    UNION ALL SELECT recipient_key, sent, 4, 'message_received', message_id, conversation_id
    FROM keyed_messages WHERE recipient_urls NOT LIKE '%,%'
    UNION ALL SELECT DISTINCT profile_key, decided_at, 5, 'decision', decision_id, status
    FROM dispositions
    UNION ALL SELECT profile_key, added, 6, 'crm_added', crm_id, keyed_crm.org_name
    FROM crm_match JOIN keyed_crm USING (crm_id)
)
WHERE happened_at IS NOT NULL AND profile_key <> ''
    AND profile_key IN (SELECT profile_key FROM crm_match)
