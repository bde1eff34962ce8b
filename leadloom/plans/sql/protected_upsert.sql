-- uses: upsert_request_batches
SELECT row_id, profile_key, full_name, job_title, company_name, score, degree, likes_company, tags
FROM contacts ANTI JOIN upsert_request_batches USING (row_id)
UNION ALL
SELECT row_id, b.profile_key, b.full_name, b.job_title, b.company_name, b.score,
    degree, likes_company, tags
FROM upsert_request_batches b LEFT JOIN contacts USING (row_id)
