"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

_LOWERCASE_TRANSLATE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

EXACT_COPIES = f"""
WITH hashed AS (SELECT doc_id, sha256(translate(coalesce(text, ''), {_LOWERCASE_TRANSLATE_ARGS})) AS text_sha256 FROM documents)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, text_sha256
FROM hashed WINDOW copies AS (PARTITION BY text_sha256)
"""

REPEATED_LINES = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_LOWERCASE_TRANSLATE_ARGS}) AS key
    FROM lines),
boilerplate AS (
    SELECT key, max(doc_id) AS owner FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5),
judged AS (SELECT *, coalesce(doc_id <> owner, false) AS dropped FROM keyed LEFT JOIN boilerplate USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scores AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_inner_product(asked.vector, other.vector)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS other ON asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 50 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""
