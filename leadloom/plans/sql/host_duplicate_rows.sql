-- uses: sightings
WITH ids AS (
    SELECT row_id, min(profile_key) AS profile_key, min(call_id) AS call_id, max(turn) AS turn
    FROM sightings ANTI JOIN contacts USING (row_id)
    GROUP BY row_id HAVING count(DISTINCT profile_key) = 1
)
SELECT profile_key, arg_max(row_id, turn) OVER same_key AS keep_id, row_id AS delete_id,
    count(*) OVER same_key AS host_rows, call_id,
    (SELECT count(DISTINCT e.call_id) FROM host_entries e
     WHERE e.profile_key = ids.profile_key AND side = 'request_body' AND action = 'create'
    ) AS create_calls
FROM ids
WINDOW same_key AS (PARTITION BY profile_key)
QUALIFY delete_id <> keep_id
