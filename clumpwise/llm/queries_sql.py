"""Brute-force DuckDB reference implementations of some corpus queries. Ids must be unique."""

LOWER_TEXT_SQL = """translate(
    coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""

CONNECTED_COMPONENTS_SQL = """
reachable(id, other) AS (
    SELECT id, id FROM members
    UNION
    SELECT id, dst FROM reachable JOIN links ON other = src
),
components AS (
    SELECT id, min(other) AS component_id, (SELECT count(*) FROM links WHERE src = id) AS n_links
    FROM reachable GROUP BY id
)"""

SIMILAR_DOCUMENTS_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({LOWER_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
),
members AS (
    SELECT doc_id AS id, list_distinct(list_transform(
        range(greatest(len(words) - 2, least(len(words), 1))),
        lambda i: array_to_string(words[i + 1 : i + 3], ' '))) AS shingles
    FROM texts
),
entries AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM members),
links AS (
    SELECT a.id AS src, b.id AS dst
    FROM entries a JOIN entries b ON a.shingle = b.shingle AND a.id != b.id
    GROUP BY a.id, b.id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
),
{CONNECTED_COMPONENTS_SQL}
SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, n_links
FROM members JOIN components USING (id)
"""

SIMILAR_EMBEDDINGS_SQL = f"""
WITH RECURSIVE members AS (SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings),
directed AS MATERIALIZED (
    FROM members
    WHERE len(list_filter(vector, lambda x: isfinite(x))) = len(vector)
        AND len(list_filter(vector, lambda x: x != 0)) > 0
),
links AS (
    SELECT a.id AS src, b.id AS dst FROM directed a, directed b
    WHERE a.id != b.id AND list_cosine_similarity(a.vector, b.vector) >= 0.95
),
{CONNECTED_COMPONENTS_SQL}
SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM components
"""

BENCHMARK_WORDS_SQL = (
    rf"regexp_extract_all({LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (SELECT doc_id, {BENCHMARK_WORDS_SQL} AS words FROM documents),
windows AS (
    SELECT item_id::VARCHAR AS item, least(len(words), 13) AS size, unnest(list_transform(
        range(greatest(len(words) - 12, 1)),
        lambda i: array_to_string(words[i + 1 : i + 13], ' '))) AS passage
    FROM (SELECT item_id, {BENCHMARK_WORDS_SQL} AS words FROM benchmark) WHERE len(words) > 0
),
holders AS MATERIALIZED (
    FROM (SELECT *, array_to_string(words, ' ') AS line FROM texts)
    JOIN windows ON contains(line, passage)
),
occurrences AS (
    SELECT doc_id, item, size, unnest(list_filter(
        range(len(words)),
        lambda i: array_to_string(words[i + 1 : i + size], ' ') = passage)) AS start
    FROM holders
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM (SELECT doc_id, item, unnest(range(start, start + size)) AS place FROM occurrences)
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""
