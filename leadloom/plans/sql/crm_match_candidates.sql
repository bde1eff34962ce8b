-- uses: engagement_rollup, keyed_crm
SELECT profile_key, crm_id,
    coalesce(crm_key = profile_key, false) AS by_key,
    coalesce(crm_name = full_name, false) AS by_name,
    count(*) OVER (PARTITION BY profile_key) AS person_candidates,
    count(*) OVER (PARTITION BY crm_id) AS crm_candidates,
    crm_id = min(crm_id) OVER (PARTITION BY profile_key) AS is_best
FROM engagement_rollup JOIN keyed_crm ON crm_key = profile_key OR crm_name = full_name
WHERE crm_name IS NOT NULL
