-- uses: timed_records
SELECT record_id, profile_key,
    lag(occupation) OVER person AS old_occupation, occupation AS new_occupation,
    lag(day) OVER person AS last_old_on, day AS changed_on
FROM timed_records
WHERE profile_key <> '' AND occupation <> ''
WINDOW person AS (PARTITION BY profile_key ORDER BY seen, source, record_id)
QUALIFY old_occupation <> new_occupation
