"""Brute-force DuckDB reference SQL for the dedup queries, run on views named after the tables."""

from string import ascii_lowercase, ascii_uppercase

SHINGLE_COMPONENTS = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i + 1:i + 5], ' ') FOR i IN range(greatest(len(words) - 4, 1))]
    ) AS shingle
    FROM texts WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id AS source, other.doc_id AS target
    FROM sized one JOIN sized other USING (shingle)
    GROUP BY source, target, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS node FROM documents
    UNION SELECT doc_id, target FROM reached JOIN links ON source = node)
SELECT doc_id, coalesce(max(size), 0) AS n_shingles, min(node) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id
"""

COSINE_COMPONENTS = """
WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x <> 0]) > 0),
links AS (
    SELECT one.vec_id AS source, other.vec_id AS target
    FROM vectors one JOIN vectors other USING (label)
    WHERE source <> target AND CASE WHEN len(one.vector) = len(other.vector)
        THEN list_cosine_similarity(one.vector, other.vector) >= 0.98 END),
reached AS (
    SELECT vec_id, vec_id AS node FROM embeddings
    UNION SELECT vec_id, target FROM reached JOIN links ON source = node)
SELECT vec_id, (SELECT count(*) FROM links WHERE source = vec_id) AS n_links,
       min(node) AS component_id, min(node) = vec_id AS kept
FROM reached GROUP BY vec_id
"""

# Lines are within one word edit if they share a template whose wildcard matches zero or one word.
TEXTS_WITHOUT_REPEATED_LINES = r"""
WITH lines AS (
    SELECT *, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS words
    FROM (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
          FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents))),
templates AS (
    SELECT doc_id, number, array_to_string(words, ' ') AS template FROM lines WHERE len(words) > 0
    UNION
    SELECT doc_id, number, md5(unnest(
        [array_to_string(words[:i] || [chr(10)] || words[i + taken + 1:], ' ')
         FOR i IN range(len(words) + 1 - taken)]))
    FROM lines, (VALUES (0), (1)) holes(taken) WHERE len(words) >= 8),
removed AS (
    SELECT DISTINCT doc_id, number, true AS goes FROM templates
    QUALIFY row_number() OVER (PARTITION BY template ORDER BY doc_id, number) > 1)
SELECT doc_id,
       CASE WHEN count(line) > 0 THEN coalesce(
           string_agg(line, chr(10) ORDER BY number) FILTER (goes IS NULL), '') END AS text,
       count(line) AS n_lines, count(goes) AS n_removed
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, number)
GROUP BY doc_id
"""
