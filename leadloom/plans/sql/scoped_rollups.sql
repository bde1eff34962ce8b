-- The rollup twice: over all of a person's records, and over those of their newest snapshot.
-- uses: record_lead_pairs
SELECT scope, profile_key,
    arg_min(COLUMNS(['profile_url', 'first_name', 'last_name', 'full_name', 'degree',
        'job_title', 'company_name', 'company_id']), turn),
    left(max(seen_at), 10) AS last_seen_date,
    max(last_commented_at) AS last_commented_at,
    flatten(list(link_items ORDER BY turn)) AS comment_urls,
    flatten(list(comment_items ORDER BY turn)) AS comment_texts,
    coalesce(sum(raw_likes) FILTER (source = 'company'), 0)::BIGINT AS likes_company,
    coalesce(sum(raw_likes) FILTER (source = 'personal'), 0)::BIGINT AS likes_personal,
    coalesce(sum(len(comment_items)) FILTER (source = 'company'), 0)::BIGINT AS comments_company,
    coalesce(sum(len(comment_items)) FILTER (source = 'personal'), 0)::BIGINT AS comments_personal
FROM (
    SELECT *, 'all' AS scope FROM record_lead_pairs
    UNION ALL
    SELECT *, 'newest' FROM record_lead_pairs
    QUALIFY snapshot_no = max(snapshot_no) OVER (PARTITION BY profile_key)
)
GROUP BY scope, profile_key
