-- uses: clean_import_rows, contact_index
SELECT action, number // 200 AS batch_no, (number % 200)::INT AS position,
    (count(*) OVER (PARTITION BY action, number // 200))::INT AS batch_size,
    row_id, profile_key, full_name, job_title, company_name, score
FROM (
    SELECT *, if(row_id IS NULL, 'create', 'update') AS action,
        row_number() OVER (PARTITION BY row_id IS NULL ORDER BY import_id) - 1 AS number
    FROM clean_import_rows LEFT JOIN contact_index USING (profile_key)
)
