"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

BENCHMARK_LEAKS = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
), worded AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 5) AS width FROM worded WHERE is_item AND len(words) > 0
), shingles AS (
    SELECT DISTINCT is_item, id, unnest(
        [array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]
    ) AS shingle
    FROM worded JOIN widths ON width <= len(words)
    WHERE NOT is_item OR width = least(len(words), 5)
), items AS (
    SELECT id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item
)
SELECT shingles.id AS doc_id, items.id AS item_id, count(*) / max(size) AS containment
FROM shingles JOIN items USING (shingle)
WHERE NOT is_item
GROUP BY ALL
HAVING containment >= 0.8
"""
