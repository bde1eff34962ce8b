-- uses: engagement_rollup, keyed_leads
SELECT profile_key, profile_url,
    EXISTS (FROM keyed_leads l WHERE l.profile_key = r.profile_key) AS has_lead,
    list_filter(['degree', 'job_title', 'company_name', 'company_id'],
        lambda name, i: coalesce([degree, job_title, company_name, company_id][i], '') = ''
    ) AS missing,
    last_seen_date
FROM engagement_rollup r
WHERE profile_key <> '' AND len(missing) > 0
