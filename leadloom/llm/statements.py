"""DuckDB reference queries for some of the reports in :mod:`leadloom.llm.queries`.

They are simple but slow, run against views named after the tables, and serve as test oracles.
"""

REPEATED_PASSAGES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, word,
           count(*) OVER ahead = 35 AS is_whole, string_agg(word, ' ') OVER ahead AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), judged AS (
    SELECT doc_id, place, word, is_whole AND count(*) OVER (PARTITION BY passage) > 1 AS repeats
    FROM windows
), covered AS (
    SELECT doc_id, place, word,
           bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING
    ) AS shingle
    FROM placed
    QUALIFY place <= greatest(1, n - 2)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT one, other
    FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 90 * (a.n_shingles + b.n_shingles - shared)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM sizes JOIN reach USING (doc_id)
GROUP BY ALL
"""

# Round 0 holds the initial codebooks; each later round holds the previous round's cluster means.
VECTOR_CODES = """
WITH RECURSIVE kept AS (
    SELECT * FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), cells AS (
    SELECT vec_id, (n - 1) // width AS part, (n - 1) % width AS place, floor(4096 * x)::BIGINT AS x
    FROM (
        SELECT vec_id, len(embedding) // 8 AS width,
               unnest(embedding)::DOUBLE AS x, generate_subscripts(embedding, 1) AS n
        FROM kept
    )
), books AS (
    SELECT 0 AS round, part, dense_rank() OVER (ORDER BY vec_id) - 1 AS entry, place, x AS centre
    FROM cells
    QUALIFY entry < 16
    UNION ALL
    SELECT round + 1, part, entry, place, coalesce(floor(sum(x) / count(x))::BIGINT, centre)
    FROM books LEFT JOIN (
        FROM cells JOIN (
            SELECT vec_id, part, entry FROM cells JOIN books USING (part, place)
            GROUP BY vec_id, part, entry
            QUALIFY row_number() OVER (
                PARTITION BY vec_id, part ORDER BY sum((x - centre) * (x - centre)), entry
            ) = 1
        ) USING (vec_id, part)
    ) USING (part, entry, place)
    WHERE round < 6
    GROUP BY round, part, entry, place, centre
), distances AS (
    SELECT vec_id, part, entry, sum((x - centre) * (x - centre)) AS distance
    FROM cells JOIN books USING (part, place)
    WHERE round = 6
    GROUP BY vec_id, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
)
SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
       sum(distance)::BIGINT AS error,
       (sum(sum(distance)) OVER (PARTITION BY label))::BIGINT AS label_error,
       (SELECT sha256(string_agg(centre, ',' ORDER BY part, entry, place))
        FROM books WHERE round = 6) AS codebooks_sha256
FROM distances JOIN kept USING (vec_id)
GROUP BY vec_id, label
"""
