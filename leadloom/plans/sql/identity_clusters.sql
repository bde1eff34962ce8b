-- uses: crm_match, crm_match_candidates
WITH RECURSIVE tied(profile_key, other) AS (
    SELECT profile_key, profile_key FROM crm_match
    UNION
    SELECT tied.profile_key, b.profile_key
    FROM tied
    JOIN crm_match_candidates a ON a.profile_key = other
    JOIN crm_match_candidates b USING (crm_id)
)
SELECT tied.profile_key, min(other) AS cluster_key, count(DISTINCT other) AS cluster_people,
    count(DISTINCT crm_id) AS cluster_crm_records, min(crm_id) AS master_crm_id
FROM tied LEFT JOIN crm_match_candidates c ON c.profile_key = other
GROUP BY ALL
