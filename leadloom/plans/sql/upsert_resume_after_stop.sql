-- uses: upsert_request_batches
SELECT b.profile_key,
    CASE WHEN applied THEN action END AS first_action,
    if(applied, 'update', 'create') AS second_action,
    greatest(1, (SELECT count(*) FROM contacts WHERE profile_key = b.profile_key)) AS table_rows,
    row_id, b.job_title, b.score, tags
FROM (
    SELECT *, action = 'update'
        OR batch_no < ceil(count(DISTINCT batch_no) OVER (PARTITION BY action) / 2) AS applied
    FROM upsert_request_batches
) b LEFT JOIN contacts USING (row_id)
