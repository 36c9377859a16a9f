"""Brute-force DuckDB reference SQL for testing the queries that have an exact expected result. Ids must be unique."""

_COMPONENTS = """
reach(id, other) AS (SELECT id, id FROM members UNION SELECT reach.id, b FROM reach JOIN links ON other = a),
components AS (
    SELECT id, min(other) AS smallest, (SELECT count(*) FROM links WHERE a = id) AS n_links FROM reach GROUP BY id
)"""

NEAR_DUPLICATE_DOCUMENTS = rf"""
WITH RECURSIVE members AS (SELECT doc_id AS id, regexp_extract_all(lower(text), '[^ \t-\r]+') AS words FROM documents),
starts AS (SELECT id, words, unnest(range(1, greatest(len(words) - 4, 1) + 1)) AS i FROM members WHERE len(words) > 0),
shingles AS (SELECT DISTINCT id, array_to_string(words[i:i + 4], ' ') AS shingle FROM starts),
sized AS (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM shingles),
links AS (
    SELECT x.id AS a, y.id AS b FROM sized x JOIN sized y ON x.shingle = y.shingle AND x.id <> y.id
    GROUP BY x.id, y.id, x.size, y.size HAVING 5 * count(*) >= 4 * (x.size + y.size - count(*))
),{_COMPONENTS}
SELECT id AS doc_id, smallest AS class_id, n_links, id = smallest AS kept FROM components
"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE members AS (SELECT vec_id AS id, embedding::DOUBLE[] AS v FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM members WHERE len(v) = len([x FOR x IN v IF isfinite(x)]) AND len([x FOR x IN v IF x <> 0]) > 0
),
links AS (
    SELECT x.id AS a, y.id AS b FROM usable x JOIN usable y ON x.id <> y.id
    WHERE CASE WHEN len(x.v) = len(y.v) THEN list_cosine_similarity(x.v, y.v) >= 0.9 END
),{_COMPONENTS}
SELECT id AS vec_id, n_links, smallest AS component_id, id = smallest AS kept FROM components
"""

_WORDS = r"""coalesce(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
), [])"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS} AS words, least(len(words), 13) AS size FROM benchmark),
windows AS (
    SELECT item_id, size, words[i:i + size - 1] AS passage
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS i FROM items WHERE size > 0)
),
passages AS (
    SELECT doc_id, i, words[i:i + size - 1] AS passage
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS i FROM docs, (SELECT DISTINCT size FROM windows))
),
hits AS (SELECT doc_id, item_id, unnest(range(i, i + size)) AS word FROM passages JOIN windows USING (passage)),
totals AS (
    SELECT doc_id, len(any_value(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256
    FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id
)
SELECT *, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated FROM totals
"""
