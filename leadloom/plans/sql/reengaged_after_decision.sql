-- uses: latest_decisions, timed_records
SELECT profile_key, status, reason, decided_at, count(*) AS records_since,
    sum(len(like_items))::BIGINT AS likes_since, sum(len(comment_items))::BIGINT AS comments_since,
    max(day) AS last_seen_on
FROM latest_decisions JOIN timed_records USING (profile_key)
WHERE status IN ('disqualified', 'nurture_cold') AND seen > decided_at
GROUP BY ALL
