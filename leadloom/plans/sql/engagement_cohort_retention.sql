-- uses: timed_records
SELECT *, active_people / cohort_size AS retention
FROM (
    SELECT DISTINCT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since,
        count(DISTINCT profile_key) OVER (PARTITION BY cohort_month, month) AS active_people,
        count(DISTINCT profile_key) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT *, min(month) OVER (PARTITION BY profile_key) AS cohort_month FROM timed_records)
)
