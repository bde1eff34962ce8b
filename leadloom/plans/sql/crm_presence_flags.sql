-- uses: engagement_rollup, crm_match
SELECT profile_key, company_name, crm_id IS NOT NULL AS in_crm,
    EXISTS (FROM crm_people c WHERE c.org_name = nullif(company_name, '')) AS account_in_crm
FROM engagement_rollup JOIN crm_match USING (profile_key)
