-- uses: engagement_rollup, latest_decisions
SELECT profile_key, full_name, degree, job_title, company_name, last_seen_date,
    likes_company, likes_personal, comments_company, comments_personal, status, reason
FROM engagement_rollup LEFT JOIN latest_decisions USING (profile_key)
WHERE status IS DISTINCT FROM 'disqualified' OR reason = 'potential_employee'
