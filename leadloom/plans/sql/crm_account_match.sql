WITH account_keys AS (
    SELECT name, array_to_string(
        if(len(words) > 1 AND words[-1] IN ('bv', 'nv', 'ltd', 'inc', 'gmbh'), words[:-2], words),
        ' ') AS account_key
    FROM (
        SELECT name, regexp_extract_all(replace(lower(name), '.', ''), '[\pL\pM\p{Nd}]+') AS words
        FROM (SELECT company_name AS name FROM leads UNION SELECT org_name FROM crm_people)
    )
)
SELECT company_name, account_key, lead_rows,
    count(DISTINCT crm_id) AS crm_records,
    count(DISTINCT crm_id) FILTER (org_name = company_name) AS exact_records,
    arg_min(org_name, crm_id) AS org_name
FROM (
    SELECT company_name, account_key, count(*) AS lead_rows
    FROM leads JOIN account_keys ON name = company_name WHERE account_key <> '' GROUP BY ALL
) LEFT JOIN (FROM crm_people JOIN account_keys ON name = org_name) USING (account_key)
GROUP BY ALL
