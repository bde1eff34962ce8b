-- uses: engagement_rollup, record_lead_pairs, crm_match, person_message_totals
SELECT profile_key, profile_url, first_name, last_name, r.full_name, degree,
    occupation, first_engagement, last_engagement, last_commented_at, comment_urls, comment_texts,
    likes_company, likes_personal, comments_company, comments_personal,
    crm_name, add_time, org_name, messages_sent, last_sent, messages_received, last_received
FROM engagement_rollup r
JOIN (
    SELECT profile_key, arg_min(COLUMNS('occupation|_engagement'), turn)
    FROM record_lead_pairs GROUP BY profile_key
) USING (profile_key)
JOIN crm_match USING (profile_key)
LEFT JOIN person_message_totals USING (profile_key)
