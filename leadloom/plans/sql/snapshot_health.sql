-- uses: parsed_records
SELECT source, snapshot_no, count(*) AS records,
    count(*) - count(person) AS keyless_records,
    count(*) - count(seen) AS untimed_records,
    count(DISTINCT person) AS people,
    count(DISTINCT person) FILTER (snapshot_no = debut) AS new_people,
    max(own_records) / count(*) AS busiest_share
FROM (
    SELECT *, min(snapshot_no) OVER (PARTITION BY source, person) AS debut,
        count(person) OVER (PARTITION BY source, snapshot_no, person) AS own_records
    FROM (SELECT *, nullif(profile_key, '') AS person FROM parsed_records)
)
GROUP BY source, snapshot_no
