"""Brute-force DuckDB SQL reference implementations of the corpus queries, where feasible."""


def _build_components_cte(nodes_sql: str) -> str:
    """Build recursive CTEs for the connected components of ``links(a, b)``, labelled by minimum id."""
    return f"""
reach(id, other) AS (
    SELECT id, id FROM ({nodes_sql}) UNION SELECT id, b FROM reach JOIN links ON a = other
),
components AS (SELECT id, min(other) AS component_id FROM reach GROUP BY id)"""


_FINITE = "len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)"

EMBEDDING_NEAR_DUPLICATES = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE {_FINITE} AND len(list_filter(embedding, lambda x: x != 0)) > 0
),
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y USING (label)
    WHERE a != b AND list_cosine_similarity(x.vector, y.vector) >= 0.93
), {_build_components_cte("SELECT vec_id AS id FROM embeddings")}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id,
       id = component_id AS kept
FROM components
"""

DOCUMENT_NEAR_DUPLICATES = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(greatest(len(words) - 3, 1)), lambda i: array_to_string(words[i + 1:i + 4], ' ')
    )) AS shingle
    FROM worded WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT x.doc_id AS a, y.doc_id AS b FROM sized x JOIN sized y USING (shingle)
    GROUP BY a, b, x.size, y.size HAVING 100 * count(*) >= 80 * (x.size + y.size - count(*))
), {_build_components_cte("SELECT doc_id AS id FROM documents")}
SELECT id AS doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = id) AS n_shingles,
       component_id, id = component_id AS kept
FROM components
"""

REPEATED_PASSAGES = """
WITH texts AS (SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits FROM documents),
excerpts AS (
    SELECT doc_id, first, digits[2 * first + 1:2 * first + 1000] AS digits
    FROM (SELECT *, unnest(range(0, strlen(digits) // 2, 100)) AS first FROM texts)
),
suffixes AS (
    SELECT doc_id, first + i AS place, substr(digits, 2 * i + 1, 2) AS byte,
           if(2 * i + 800 <= strlen(digits), hash(substr(digits, 2 * i + 1, 800)), NULL) AS ahead
    FROM (SELECT *, unnest(range(least(strlen(digits) // 2, 100))) AS i FROM excerpts)
),
counted AS (
    SELECT *,
           ahead IN (SELECT ahead FROM suffixes GROUP BY ahead HAVING count(ahead) > 1) AS repeats
    FROM suffixes
),
covered AS (
    SELECT *, coalesce(place - max(place) FILTER (repeats) OVER along < 400, false) AS removed
    FROM counted WINDOW along AS (PARTITION BY doc_id ORDER BY place)
),
runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER along AS opens,
           last_value(if(byte BETWEEN '80' AND 'BF', NULL, removed) IGNORE NULLS) OVER along
               AS character_removed
    FROM covered WINDOW along AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
           AS kept_sha256,
       if(count(documents.text) = 0, NULL, decode(unhex(
           coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT character_removed), '')
       ))) AS text
FROM documents LEFT JOIN runs USING (doc_id) GROUP BY doc_id
"""

NEAREST_EMBEDDINGS = f"""
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings WHERE {_FINITE}
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 20
"""
