-- uses: record_deliveries
SELECT profile_key, source, count(*) AS records, coalesce(sum(raw_likes), 0)::BIGINT AS likes,
    sum(len(comment_items))::BIGINT AS comments, max(seen_at) AS last_seen_at
FROM record_deliveries
WHERE delivery = 1 AND profile_key IS NOT NULL
GROUP BY ALL
