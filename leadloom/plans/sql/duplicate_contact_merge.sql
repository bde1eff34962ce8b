WITH labelled AS (
    SELECT *, list_filter(
        list_transform(string_split(coalesce(tags, ''), ','), lambda piece: trim(piece, ' ')),
        lambda piece: piece <> '') AS own
    FROM contacts WHERE profile_key <> ''
), merged AS (
    SELECT max(row_id) AS row_id, list_sort(list(row_id)) AS row_ids,
        list_sort(list_distinct(flatten(list(own)))) AS labels
    FROM labelled GROUP BY profile_key HAVING count(*) > 1
)
SELECT profile_key, labelled.* EXCLUDE (profile_key, tags, own),
    nullif(array_to_string(labels, ','), '') AS tags,
    list_filter(labels, lambda piece: NOT list_contains(own, piece)) AS added_tags,
    row_ids[:-2] AS merged_row_ids
FROM labelled JOIN merged USING (row_id)
