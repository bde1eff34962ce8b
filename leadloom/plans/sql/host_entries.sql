-- The objects with a key in the requests to the host and in its answers.
SELECT call_id, action, status, side, position,
    if(json_type(entry, 'id') IN ('BIGINT', 'UBIGINT'), try_cast(entry ->> 'id' AS BIGINT), NULL)
        AS row_id,
    entry ->> 'profile_key' AS profile_key
FROM (
    SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) - 1 AS position
    FROM (
        SELECT call_id, action, status, side, try_cast(body AS JSON) AS parsed,
            if(action = 'list', parsed -> '$.results[*]', parsed -> '$.items[*]') AS entries
        FROM host_calls UNPIVOT (body FOR side IN (request_body, response_body))
    )
)
WHERE json_type(entry, 'profile_key') = 'VARCHAR' AND profile_key <> ''
