-- uses: host_entries
SELECT row_id, profile_key, call_id, action, (call_id, position) AS turn
FROM host_entries
WHERE side = 'response_body' AND action IN ('create', 'list') AND status BETWEEN 200 AND 299
    AND row_id IS NOT NULL
