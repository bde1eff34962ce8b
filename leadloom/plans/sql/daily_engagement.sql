-- uses: parsed_records
SELECT source, seen::DATE AS day, count(*) FILTER (NOT late) AS records,
    sum(if(late, 0, len(like_items)))::BIGINT AS likes,
    sum(if(late, 0, len(comment_items)))::BIGINT AS comments,
    count(*) FILTER (late) AS late_records
FROM (
    SELECT *, coalesce(seen < max(seen) OVER lower_snapshots - INTERVAL 7 DAY, false) AS late
    FROM parsed_records
    WHERE seen IS NOT NULL
    WINDOW lower_snapshots AS (
        ORDER BY snapshot_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
GROUP BY ALL
