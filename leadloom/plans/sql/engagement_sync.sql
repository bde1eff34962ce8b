-- uses: synced_rows
SELECT * FROM contacts ANTI JOIN synced_rows USING (row_id)
UNION ALL
SELECT * EXCLUDE (scope) FROM synced_rows WHERE scope = 'all'
