-- uses: timed_records
SELECT *, row_number() OVER (ORDER BY score DESC, profile_key) AS priority
FROM (
    SELECT profile_key, sum(len(like_items) + len(comment_items))::BIGINT AS actions,
        sum((len(like_items) + len(comment_items))
            * pow(0.5, epoch(TIMESTAMP '2025-01-01' - seen) / 86400 / 30)) AS score
    FROM timed_records ANTI JOIN dispositions USING (profile_key)
    WHERE seen < TIMESTAMP '2025-01-01' AND profile_key <> ''
    GROUP BY profile_key
)
