-- uses: engagement_rollup, crm_match, keyed_crm, latest_decisions
SELECT profile_key, if(crm_id IS NULL, 'create', 'exists') AS action, crm_id,
    if(crm_id IS NULL, coalesce(nullif(r.full_name, ''), profile_key), c.crm_name) AS crm_name,
    if(crm_id IS NULL, profile_url, crm_url) AS crm_url,
    if(crm_id IS NULL, nullif(company_name, ''), c.org_name) AS org_name,
    decided_at
FROM engagement_rollup r
JOIN latest_decisions USING (profile_key)
JOIN crm_match USING (profile_key)
LEFT JOIN keyed_crm c USING (crm_id)
WHERE status = 'nurture_cold' AND profile_key <> ''
