-- uses: timed_records
SELECT *, (sum(new_people) OVER (PARTITION BY source ORDER BY day))::BIGINT AS audience,
    avg(records) OVER (PARTITION BY source ORDER BY day ROWS 6 PRECEDING) AS records_7d_avg
FROM (
    SELECT source, day, count(record_id) AS records, count(DISTINCT profile_key) AS people,
        count(DISTINCT profile_key) FILTER (day = first_day) AS new_people
    FROM (
        SELECT source, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
        FROM timed_records GROUP BY source
    ) LEFT JOIN (
        SELECT *, min(day) OVER (PARTITION BY source, profile_key) AS first_day FROM timed_records
    ) USING (source, day)
    GROUP BY ALL
)
