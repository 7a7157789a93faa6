"""Brute-force (all-pairs) DuckDB SQL reference implementations for some of ``sensorcast.llm.queries``."""

_WORDS_CTE = r"""
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS w FROM documents)"""

DOCUMENT_DUPLICATES = f"""
WITH RECURSIVE {_WORDS_CTE},
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i + 1:i + 3], ' ') FOR i IN range(greatest(len(w) - 2, 1))]) AS s
    FROM words WHERE len(w) > 0),
sizes AS MATERIALIZED (SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (s) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 85 * (a.n + b.n - shared.n)),
reached AS (
    SELECT doc_id, doc_id AS via FROM documents UNION SELECT doc_id, other FROM reached JOIN links ON via = one)
SELECT doc_id, n AS n_shingles, min(via) AS component_id, doc_id = min(via) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

EMBEDDING_DUPLICATES = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0),
links AS MATERIALIZED (
    SELECT a.vec_id AS one, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id != b.vec_id AND CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.98 END),
reached AS (
    SELECT vec_id, vec_id AS via FROM embeddings UNION SELECT vec_id, other FROM reached JOIN links ON via = one)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links, min(via) AS component_id,
    vec_id = min(via) AS kept
FROM reached GROUP BY vec_id
"""
