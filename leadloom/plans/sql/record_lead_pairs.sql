-- Each record with each of its leads. `turn` is the order in which the pairs take precedence.
-- uses: keyed_records, lead_history_dates
SELECT *, row_number() OVER (ORDER BY source, record_id, lead_id) AS turn
FROM keyed_records LEFT JOIN lead_history_dates USING (profile_key)
