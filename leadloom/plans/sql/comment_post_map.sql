-- uses: parsed_records
SELECT record_id, commented_posts[i] AS post_urn, arg_max(comment_items[i], i) AS comment_text
FROM (
    SELECT *, unnest(generate_series(1, least(len(commented_posts), len(comment_items)))) AS i
    FROM parsed_records
)
GROUP BY ALL
