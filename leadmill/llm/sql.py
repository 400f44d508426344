"""Brute-force DuckDB SQL reference implementations of the exact queries."""

NEAREST_BINARY_CODES = """
WITH codes AS (
    SELECT vec_id, len(embedding) AS bits,
           array_to_string([if(x > 0, '1', '0') FOR x IN embedding], '')::BIT AS code
    FROM embeddings
    WHERE len(embedding) > 0 AND len([x FOR x IN embedding IF NOT isnan(x)]) = len(embedding)),
distances AS (
    SELECT q.vec_id AS query_id, c.vec_id, bit_count(xor(q.code, c.code))::INTEGER AS distance
    FROM codes q JOIN codes c ON q.bits = c.bits AND q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id))::INTEGER AS rank,
       vec_id, distance
FROM distances QUALIFY rank <= 10
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+')"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[place:place + 4], ' ')
                                  FOR place IN range(1, greatest(len(words) - 3, 2))
                                  IF len(words) > 0]) AS shingles
    FROM texts),
entries AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT x.doc_id AS a, y.doc_id AS b FROM entries x JOIN entries y USING (shingle)
    GROUP BY a, b, x.size, y.size HAVING 100 * count(*) >= 75 * (x.size + y.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets
JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_WORDS}, '')) AS token FROM documents),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known,
       sum(log10((coalesce(c, 0) + 0.1) / (SELECT sum(c) + 0.1 * (count(*) + 1) FROM counts)))
           AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id
"""
