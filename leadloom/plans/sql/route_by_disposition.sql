-- uses: keyed_records, latest_decisions
SELECT DISTINCT profile_key, coalesce(route, 'review') AS route, decision_id, status, reason
FROM keyed_records LEFT JOIN latest_decisions USING (profile_key)
