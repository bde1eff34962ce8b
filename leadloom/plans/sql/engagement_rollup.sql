-- uses: scoped_rollups
SELECT * EXCLUDE (scope) FROM scoped_rollups WHERE scope = 'all'
