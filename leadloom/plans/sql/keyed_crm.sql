-- uses: url_keys
SELECT DISTINCT c.*, profile_key AS crm_key,
    CASE WHEN add_time NOT LIKE '0000%' AND regexp_full_match(
            add_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        THEN try_cast(add_time AS TIMESTAMP) END AS added
FROM crm_people c LEFT JOIN url_keys ON url = crm_url
