-- uses: timed_records
SELECT DISTINCT decision_id, record_id, profile_key, source,
    date_diff('microsecond', decided_at, seen) // 1000000 AS delay_seconds
FROM dispositions JOIN timed_records USING (profile_key)
WHERE status = 'outreach' AND seen > decided_at AND seen <= decided_at + INTERVAL 14 DAY
