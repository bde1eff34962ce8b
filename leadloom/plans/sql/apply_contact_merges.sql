-- uses: duplicate_contact_merge
SELECT * FROM contacts ANTI JOIN duplicate_contact_merge USING (profile_key)
UNION ALL BY NAME
SELECT * EXCLUDE (added_tags, merged_row_ids) FROM duplicate_contact_merge
