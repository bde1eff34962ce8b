-- uses: timed_records, previous_engagement, latest_decisions, contact_status, crm_match
SELECT source AS first_source, month AS first_month, count(*) AS engaged,
    count(decision_id) AS reviewed,
    count(*) FILTER (route IN ('action', 'crm')) AS qualified,
    count(*) FILTER (route IN ('action', 'crm') AND contacted) AS contacted,
    count(crm_id) FILTER (route IN ('action', 'crm') AND contacted) AS in_crm
FROM timed_records
LEFT JOIN latest_decisions USING (profile_key)
JOIN contact_status USING (profile_key)
JOIN crm_match USING (profile_key)
WHERE record_id IN (SELECT record_id FROM previous_engagement WHERE is_first)
GROUP BY ALL
