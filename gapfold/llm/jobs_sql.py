"""Reference DuckDB queries for the corpus jobs that require neither a model nor a tokenizer."""

SHARD_DOCUMENTS_SQL = """
WITH sized AS (SELECT doc_id, coalesce(strlen(text), 0) + 1 AS size FROM documents),
laid_out AS (
    SELECT *, sum(size) OVER (ORDER BY doc_id NULLS FIRST ROWS UNBOUNDED PRECEDING) AS byte_end FROM sized
),
cut AS (SELECT *, ((2 * byte_end - size) * 16 // (2 * sum(size) OVER ()))::INTEGER AS shard FROM laid_out)
SELECT doc_id, size, shard, row_number() OVER (PARTITION BY shard ORDER BY byte_end) - 1 AS slot FROM cut
"""

EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER equal_texts AS keep_id,
       count(*) OVER equal_texts AS group_size,
       row_number() OVER (equal_texts ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW equal_texts AS (PARTITION BY coalesce(text, ''))
"""

STRIP_SOURCE_BOILERPLATE_SQL = r"""
WITH site_pages AS MATERIALIZED (
    SELECT row_number() OVER () AS page, doc_id, source, text, coalesce(source, '') AS host,
           count(*) OVER (PARTITION BY coalesce(source, '')) AS n_host_pages, string_split(text, chr(10)) AS parts
    FROM documents
),
lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (SELECT page, host, n_host_pages, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
          FROM site_pages)
),
frequent AS (
    SELECT host, content, true AS dropped FROM lines WHERE content != '' GROUP BY host, content
    HAVING count(DISTINCT page) >= 5 AND count(DISTINCT page) / max(n_host_pages) > 0.02
),
rebuilt AS (
    SELECT page, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (dropped IS NULL), '') AS text,
           count(dropped) AS n_dropped_lines
    FROM lines LEFT JOIN frequent USING (host, content) GROUP BY page
)
SELECT doc_id, source, rebuilt.text, coalesce(n_dropped_lines, 0) AS n_dropped_lines
FROM site_pages LEFT JOIN rebuilt USING (page)
"""

NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM worded),
shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word) OVER later, lead(word, 2) OVER later, lead(word, 3) OVER later) AS shingle
    FROM placed WINDOW later AS (PARTITION BY doc_id ORDER BY i) QUALIFY i <= greatest(n - 3, 1)
),
sizes AS (SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id),
links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n_shared
          FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n_shared >= 85 * (a.n_shingles + b.n_shingles - n_shared)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, component_id, coalesce(n_links, 0) AS n_links
FROM (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id)
LEFT JOIN sizes USING (doc_id)
LEFT JOIN (SELECT one AS doc_id, count(*) AS n_links FROM links GROUP BY one) USING (doc_id)
"""
