-- uses: keyed_crm, timed_records
SELECT crm_id, crm_key AS profile_key,
    count(*) FILTER (source = 'company') AS touches_company,
    count(*) FILTER (source = 'personal') AS touches_personal,
    first(source ORDER BY seen, source, record_id) AS first_source,
    last(source ORDER BY seen, source, record_id) AS last_source,
    (date_diff('millisecond', min(seen), added) // 86400000)::INT AS days_to_crm
FROM keyed_crm LEFT JOIN timed_records r
    ON r.profile_key = crm_key AND seen >= added - INTERVAL 90 DAY AND seen < added
WHERE added IS NOT NULL AND crm_key <> ''
GROUP BY crm_id, crm_key, added
