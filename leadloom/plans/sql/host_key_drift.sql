-- uses: sightings, synced_rows
WITH listed AS (
    SELECT row_id, c.profile_key AS stored_key, coalesce(s.profile_key, c.profile_key) AS host_key,
        call_id
    FROM contacts c
    FULL JOIN (FROM sightings QUALIFY turn = max(turn) OVER (PARTITION BY row_id)) s USING (row_id)
)
SELECT *, EXISTS (FROM synced_rows s WHERE s.row_id = drifted.row_id) AS would_overwrite,
    (SELECT max(row_id) FROM listed WHERE host_key = nullif(drifted.stored_key, '')) AS next_row_id
FROM listed AS drifted SEMI JOIN contacts USING (row_id)
WHERE stored_key IS DISTINCT FROM host_key
