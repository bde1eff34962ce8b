-- uses: keyed_leads
SELECT lead_id, profile_key, job_title, company_name, company_id,
    dates[1] AS first_engagement, dates[2] AS last_engagement,
    dates[3] AS first_local, dates[4] AS last_local
FROM (
    SELECT *,
        try(epoch_ms(history[1].timestamp)) AS first_edit,
        try(epoch_ms(history[-1].timestamp)) AS last_edit,
        list_transform(
            [first_edit, last_edit,
                timezone('Europe/Brussels', timezone('UTC', first_edit)),
                timezone('Europe/Brussels', timezone('UTC', last_edit))],
            lambda edit: CASE WHEN year(edit) BETWEEN 1 AND 9999 THEN edit::DATE END) AS dates
    FROM keyed_leads
)
