"""Equivalent DuckDB SQL for selected corpus queries."""

CONTAMINATION_REPORT_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, row_number() OVER () AS row_no, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, row_number() OVER (), doc_id, text FROM documents
), worded AS MATERIALIZED (
    SELECT is_item, row_no, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM worded WHERE is_item AND len(words) > 0
), windows AS MATERIALIZED (
    SELECT is_item, row_no, id, size, unnest(range(1, len(words) - size + 2)) AS place,
           unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM worded JOIN sizes ON NOT is_item OR size = least(len(words), 10)
), hits AS (
    SELECT doc.row_no, coalesce(item.id::VARCHAR, '') AS item_id,
           unnest(range(doc.place, doc.place + doc.size)) AS place
    FROM windows doc JOIN windows item ON doc.passage = item.passage
    WHERE item.is_item AND NOT doc.is_item
), found AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM hits GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       items IS NOT NULL AS contaminated
FROM worded LEFT JOIN found USING (row_no) WHERE NOT is_item
"""

NEAREST_EMBEDDINGS_SQL = """
WITH codes AS (
    SELECT DISTINCT vec_id, list_filter(
        range(1, len(embedding) + 1),
        lambda i: embedding[i] > 0 AND NOT isnan(embedding[i])) AS ones
    FROM embeddings WHERE vec_id IS NOT NULL AND embedding IS NOT NULL
), distances AS (
    SELECT query.vec_id AS query_id, code.vec_id,
           min(len(query.ones) + len(code.ones) - 2 * len(list_intersect(query.ones, code.ones)))
               AS bits
    FROM codes query, codes code WHERE query.vec_id % 100 = 0 GROUP BY ALL
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY bits, vec_id))::INTEGER AS rank,
       vec_id, bits::INTEGER AS distance
FROM distances QUALIFY rank <= 10
"""
