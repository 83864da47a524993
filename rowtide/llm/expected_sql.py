"""DuckDB reference queries that compute expected results for corpus queries expressible in SQL."""

KEPT_OF_EQUAL_TEXTS = r"""
WITH squeezed AS (
    SELECT doc_id, length(coalesce(text, '')) AS points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
    first(doc_id) OVER (PARTITION BY content ORDER BY points DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    doc_id = keep_id AS kept,
    sha256(content) AS text_sha256
FROM squeezed
"""

SHINGLE_COMPONENTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[n:n + 2], ' ') FOR n IN range(1, greatest(len(words) - 1, 2))]
    ) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
    FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id
    GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 90 * (x.size + y.size - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id,
    (SELECT count(*) FROM links WHERE a = reached.doc_id) AS n_links
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY reached.doc_id
"""

NEAREST_SIGN_CODES = """
WITH codes AS (
    SELECT vec_id, [n FOR n IN range(1, len(embedding) + 1)
        IF embedding[n] > 0 AND NOT isnan(embedding[n])] AS ones
    FROM embeddings WHERE embedding IS NOT NULL
), distances AS (
    SELECT q.vec_id AS query_id, c.vec_id AS neighbour_id,
        (len(q.ones) + len(c.ones) - 2 * len(list_intersect(q.ones, c.ones)))::INT AS distance
    FROM codes q, codes c WHERE q.vec_id % 100 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbour_id))::INT AS rank,
    neighbour_id, distance
FROM distances QUALIFY rank <= 10
"""
