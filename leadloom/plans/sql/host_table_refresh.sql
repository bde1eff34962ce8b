-- The given contacts all have an id, so none is pending or learns one.
-- uses: sightings
WITH shown AS (
    FROM sightings QUALIFY turn = max(turn) OVER (PARTITION BY row_id)
), stored AS (
    SELECT c.* REPLACE (coalesce(s.profile_key, c.profile_key) AS profile_key),
        CASE WHEN s.profile_key IS NULL THEN 'unseen'
             WHEN s.profile_key = c.profile_key THEN 'confirmed'
             ELSE 'rekeyed' END AS host_state,
        if(host_state = 'rekeyed', c.profile_key, NULL) AS previous_key,
        s.call_id
    FROM contacts c LEFT JOIN shown s ON s.row_id = c.row_id
)
FROM stored
UNION ALL BY NAME
SELECT row_id, profile_key, 'added' AS host_state, call_id
FROM shown ANTI JOIN contacts USING (row_id)
WHERE NOT EXISTS (FROM stored WHERE stored.profile_key = shown.profile_key)
QUALIFY turn = max(turn) OVER (PARTITION BY profile_key)
