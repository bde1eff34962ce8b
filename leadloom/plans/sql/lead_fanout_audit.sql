-- uses: keyed_leads, keyed_records
SELECT *, likes * (lead_rows - 1) AS excess_likes, comments * (lead_rows - 1) AS excess_comments
FROM (
    SELECT profile_key, lead_rows, variants, count(record_id) AS records,
        coalesce(sum(raw_likes), 0)::BIGINT AS likes,
        coalesce(sum(len(comment_items)), 0)::BIGINT AS comments
    FROM (
        SELECT profile_key, count(*) AS lead_rows,
            count(DISTINCT [job_title, company_name, company_id]) AS variants
        FROM keyed_leads WHERE profile_key IS NOT NULL GROUP BY ALL HAVING count(*) > 1
    ) LEFT JOIN keyed_records USING (profile_key)
    GROUP BY ALL
)
