-- uses: message_rankings
SELECT coalesce(s.profile, r.profile) AS profile, coalesce(s.name, r.name) AS name,
    s.message_count AS messages_sent, s.last_at AS last_sent,
    r.message_count AS messages_received, r.last_at AS last_received
FROM (FROM message_rankings WHERE direction = 'sent') s
FULL JOIN (FROM message_rankings WHERE direction = 'received') r
    ON s.profile = r.profile AND s.name IS NOT DISTINCT FROM r.name
WHERE NOT contains(coalesce(s.profile, r.profile), ',')
