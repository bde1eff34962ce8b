-- uses: engagement_rollup, keyed_crm
WITH named AS (
    SELECT profile_key, full_name,
        trim(regexp_replace(lower(full_name), ' +', ' ', 'g'), ' ') AS folded
    FROM engagement_rollup
    WHERE folded <> ''
)
SELECT crm_id, crm_name, crm_key AS url_key, by_url.full_name AS url_name,
    min(by_name.profile_key) AS name_key
FROM keyed_crm
JOIN named by_url ON by_url.profile_key = crm_key
JOIN named by_name ON by_name.folded = trim(regexp_replace(lower(crm_name), ' +', ' ', 'g'), ' ')
GROUP BY ALL
HAVING count(*) = 1 AND name_key <> url_key
