-- Every slug and last URL segment, percent-decoded. The pattern cuts the text into whole UTF-8
-- sequences, the longest broken starts of one, and single characters.
-- uses: url_segments
SELECT raw, coalesce(array_to_string(list_transform(
    regexp_extract_all(raw, replace(replace(
        '(?is)%(?:C[2-9A-F]|D#)@?|%E0(?:%[AB]#@?)?|%ED(?:%[89]#@?)?|%E#@{0,2}'
        || '|%F0(?:%[9AB]#@{0,2})?|%F4(?:%8#@{0,2})?|%F[1-3]@{0,3}|%##|.',
        '@', '(?:%[89AB]#)'), '#', '[0-9A-F]')),
    lambda piece: coalesce(try(url_decode(piece)), chr(65533))), ''), '') AS decoded
FROM (SELECT segment AS raw FROM url_segments UNION SELECT slug FROM leads)
WHERE raw IS NOT NULL
