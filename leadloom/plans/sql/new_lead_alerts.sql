-- uses: record_lead_pairs, keyed_crm
SELECT profile_key, record_id, snapshot_no, source, full_name, job_title, company_name
FROM record_lead_pairs
ANTI JOIN contacts USING (profile_key)
ANTI JOIN keyed_crm ON crm_key = profile_key
WHERE profile_key <> ''
QUALIFY row_number() OVER (PARTITION BY profile_key ORDER BY snapshot_no, record_id, lead_id) = 1
