SELECT profile_key, period_no::INT AS period_no, status, reason, min(decided_at) AS valid_from,
    lead(min(decided_at)) OVER periods AS valid_to,
    lead(period_no) OVER periods IS NULL AS is_current,
    count(*) AS decisions
FROM (
    SELECT *, count_if(opens)
        OVER (PARTITION BY profile_key ORDER BY decided_at, decision_id) AS period_no
    FROM (
        SELECT *, [status, reason] IS DISTINCT FROM lag([status, reason])
            OVER (PARTITION BY profile_key ORDER BY decided_at, decision_id) AS opens
        FROM (SELECT DISTINCT * FROM dispositions WHERE profile_key IS NOT NULL)
    )
)
GROUP BY profile_key, period_no, status, reason
WINDOW periods AS (PARTITION BY profile_key ORDER BY period_no)
