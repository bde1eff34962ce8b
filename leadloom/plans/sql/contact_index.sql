SELECT profile_key, max(row_id) AS row_id FROM contacts GROUP BY profile_key
