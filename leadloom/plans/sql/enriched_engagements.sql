-- uses: record_lead_pairs
SELECT record_id, lead_id, profile_key, source, job_title, company_name, company_id,
    if(source = 'company', raw_likes, 0) AS likes_company,
    if(source = 'personal', raw_likes, 0) AS likes_personal,
    if(source = 'company', len(comment_items), 0) AS comments_company,
    if(source = 'personal', len(comment_items), 0) AS comments_personal
FROM record_lead_pairs
