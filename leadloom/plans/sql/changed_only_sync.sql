-- uses: synced_rows
WITH compared AS (
    SELECT s.* EXCLUDE (scope, score, tags), if(row_id IS NULL, NULL, list_filter([
        if(s.profile_url IS DISTINCT FROM c.profile_url, 'profile_url', NULL),
        if(s.first_name IS DISTINCT FROM c.first_name, 'first_name', NULL),
        if(s.last_name IS DISTINCT FROM c.last_name, 'last_name', NULL),
        if(s.full_name IS DISTINCT FROM c.full_name, 'full_name', NULL),
        if(s.degree IS DISTINCT FROM c.degree, 'degree', NULL),
        if(s.job_title IS DISTINCT FROM c.job_title, 'job_title', NULL),
        if(s.company_name IS DISTINCT FROM c.company_name, 'company_name', NULL),
        if(s.company_id IS DISTINCT FROM c.company_id, 'company_id', NULL),
        if(s.last_seen_date IS DISTINCT FROM c.last_seen_date, 'last_seen_date', NULL),
        if(s.last_commented_at IS DISTINCT FROM c.last_commented_at, 'last_commented_at', NULL),
        if(s.comment_urls IS DISTINCT FROM c.comment_urls, 'comment_urls', NULL),
        if(s.comment_texts IS DISTINCT FROM c.comment_texts, 'comment_texts', NULL),
        if(s.likes_company IS DISTINCT FROM c.likes_company, 'likes_company', NULL),
        if(s.likes_personal IS DISTINCT FROM c.likes_personal, 'likes_personal', NULL),
        if(s.comments_company IS DISTINCT FROM c.comments_company, 'comments_company', NULL),
        if(s.comments_personal IS DISTINCT FROM c.comments_personal, 'comments_personal', NULL)
    ], lambda name: name IS NOT NULL)) AS changed_columns
    FROM synced_rows s LEFT JOIN contacts c USING (row_id)
    WHERE scope = 'all'
)
SELECT if(row_id IS NULL, 'create', 'update') AS action,
    (row_number() OVER in_turn - 1) // 200 AS batch_no,
    ((row_number() OVER in_turn - 1) % 200)::INT AS position,
    row_id, changed_columns, * EXCLUDE (row_id, changed_columns)
FROM compared
WHERE changed_columns IS DISTINCT FROM []
WINDOW in_turn AS (PARTITION BY row_id IS NULL ORDER BY profile_key)
