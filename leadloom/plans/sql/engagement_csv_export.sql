-- uses: engagement_rollup
SELECT row_number() OVER (ORDER BY r.profile_key) - 1 AS row_index,
    nullif(COLUMNS('profile_|_name|degree|job_title|company_id|last_'), ''),
    COLUMNS('^comment|^likes')
FROM engagement_rollup r
