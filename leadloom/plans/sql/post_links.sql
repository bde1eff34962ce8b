-- uses: keyed_records
SELECT DISTINCT profile_key, unnest(liked_posts || commented_posts) AS post_urn FROM keyed_records
