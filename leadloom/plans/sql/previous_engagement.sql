-- uses: timed_records
SELECT record_id, profile_key, source, seen_at, row_number() OVER person = 1 AS is_first,
    lag(record_id) OVER person AS previous_record_id,
    lag(seen_at) OVER person AS previous_seen_at,
    lag(source) OVER person AS previous_source
FROM timed_records
WINDOW person AS (PARTITION BY profile_key ORDER BY seen, source, record_id)
