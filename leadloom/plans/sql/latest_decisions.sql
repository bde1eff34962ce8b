SELECT *,
    CASE status WHEN 'outreach' THEN 'action' WHEN 'nurture_cold' THEN 'crm'
        WHEN 'disqualified' THEN 'hidden' ELSE 'review' END AS route
FROM dispositions
WHERE profile_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY profile_key ORDER BY decided_at DESC, decision_id DESC) = 1
