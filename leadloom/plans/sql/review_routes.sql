-- uses: latest_decisions
SELECT profile_key, decision_id, decided_at, status, reason, route, decisions
FROM latest_decisions
JOIN (
    SELECT profile_key, count(DISTINCT decision_id) AS decisions FROM dispositions GROUP BY ALL
) USING (profile_key)
