-- uses: keyed_records
SELECT *, seen::DATE AS day, date_trunc('month', seen)::DATE AS month
FROM keyed_records
WHERE seen IS NOT NULL
