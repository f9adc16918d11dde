"""The results of those corpus queries that DuckDB SQL can state, by brute force. The tests compare the two."""

_COMPONENTS_CTE = """reach(id, root) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT links.other, reach.root FROM reach JOIN links USING (id) WHERE reach.root < links.other),
components AS (SELECT id, min(root) AS component_id FROM reach GROUP BY id)"""

NEAR_DUPLICATE_DOCUMENTS_SQL = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents),
shingles AS (
    SELECT DISTINCT id, unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS shingle
    FROM words WHERE len(w) > 0),
nodes AS (SELECT id, count(shingle) AS size FROM words LEFT JOIN shingles USING (id) GROUP BY id),
common AS (
    SELECT a.id, b.id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT common.id, other FROM common JOIN nodes a ON a.id = common.id JOIN nodes b ON b.id = other
    WHERE 100 * n >= 75 * (a.size + b.size - n)),
{_COMPONENTS_CTE}
SELECT id AS doc_id, size AS n_shingles, component_id, id = component_id AS kept FROM nodes JOIN components USING (id)
"""

NEAR_DUPLICATE_EMBEDDINGS_SQL = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id, embedding::DOUBLE[] AS v, label FROM embeddings),
usable AS MATERIALIZED (
    FROM nodes WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x <> 0]) > 0),
pairs AS MATERIALIZED (
    SELECT a.id, b.id AS other, a.v, b.v AS w
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.v) = len(b.v) AND a.id <> b.id),
links AS (SELECT id, other FROM pairs WHERE list_cosine_similarity(v, w) >= 0.98),
{_COMPONENTS_CTE}
SELECT id AS vec_id, count(other) AS n_links, component_id, id = component_id AS kept
FROM components LEFT JOIN links USING (id) GROUP BY id, component_id
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, url, coalesce(html, '') AS html, strlen(coalesce(html, '')) AS payload_bytes,
        nullif(max(page_id) OVER (PARTITION BY html), page_id) AS largest
    FROM pages)
SELECT page_id, payload_bytes, sha1(html) AS payload_digest,
    if(payload_bytes >= 1000 AND largest IS NOT NULL, 'revisit', 'response') AS record_type,
    if(payload_bytes >= 1000, largest, NULL) AS refers_to
FROM payloads
"""
