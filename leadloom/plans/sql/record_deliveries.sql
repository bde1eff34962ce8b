-- Every record with the number of its delivery among the records of the same content.
-- uses: parsed_records
SELECT *, row_number() OVER (
    PARTITION BY source, profile_url, first_name, last_name, full_name, degree, occupation,
        posts_url, comment_url, comments, seen_at, last_commented_at
    ORDER BY record_id) AS delivery
FROM parsed_records
