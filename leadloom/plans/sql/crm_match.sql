-- uses: engagement_rollup, crm_match_candidates, keyed_crm
SELECT profile_key, full_name, crm_id, crm_name, org_name, add_time,
    CASE WHEN by_key THEN 'key' WHEN by_name THEN 'name' END AS match_rule
FROM engagement_rollup
LEFT JOIN (FROM crm_match_candidates WHERE is_best) USING (profile_key)
LEFT JOIN keyed_crm USING (crm_id)
