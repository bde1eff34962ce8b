-- The contacts rows that a sync writes, for both scopes of the rollup.
-- uses: scoped_rollups, contact_index
SELECT scope, i.row_id, r.* EXCLUDE (scope), c.score, c.tags
FROM (
    SELECT scope, profile_key,
        nullif(COLUMNS('profile_url|_name|degree|job_title|company_id|last_'), ''),
        COLUMNS('^comment|^likes')
    FROM scoped_rollups
    WHERE profile_key <> ''
) r
LEFT JOIN contact_index i ON i.profile_key = r.profile_key
LEFT JOIN contacts c ON c.row_id = i.row_id
