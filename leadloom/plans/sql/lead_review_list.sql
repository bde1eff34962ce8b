-- uses: review_queue, crm_presence_flags, contact_status, route_by_disposition
-- uses: previous_engagement, timed_records
SELECT profile_key, full_name, degree, job_title, q.company_name, in_crm, account_in_crm,
    connected_since, first_message_on, seen_at AS latest_seen_at, is_first, previous_seen_at,
    previous_source, q.status, q.reason, route
FROM review_queue q
JOIN crm_presence_flags USING (profile_key)
JOIN contact_status USING (profile_key)
JOIN route_by_disposition USING (profile_key)
LEFT JOIN (
    FROM previous_engagement
    WHERE record_id IN (
        SELECT last(record_id ORDER BY seen, source, record_id)
        FROM timed_records GROUP BY profile_key
    )
) USING (profile_key)
