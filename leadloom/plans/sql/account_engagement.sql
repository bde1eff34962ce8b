-- uses: engagement_rollup, crm_match
SELECT company_id,
    first(company_name ORDER BY bearers DESC, company_name)
        FILTER (company_name <> '') AS company_name,
    count(*) AS people, count(crm_id) AS people_in_crm,
    sum(likes)::BIGINT AS likes, sum(comments)::BIGINT AS comments,
    first(profile_key ORDER BY likes + comments DESC, profile_key) AS top_profile_key
FROM (
    SELECT *, likes_company + likes_personal AS likes,
        comments_company + comments_personal AS comments,
        count(*) OVER (PARTITION BY company_id, company_name) AS bearers
    FROM engagement_rollup JOIN crm_match USING (profile_key)
)
WHERE company_id <> ''
GROUP BY company_id
