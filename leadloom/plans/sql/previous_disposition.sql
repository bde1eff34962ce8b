-- uses: keyed_records
SELECT record_id, r.profile_key, decision_id, decided_at, status, reason
FROM keyed_records r LEFT JOIN dispositions d ON d.profile_key = r.profile_key AND decided_at < seen
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY decided_at DESC, decision_id DESC) = 1
