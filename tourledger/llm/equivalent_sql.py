"""Independent DuckDB SQL implementations of two queries over `documents`, used for reference results in tests."""

COMMON_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS pieces FROM documents),
lines AS (SELECT doc_id, unnest(pieces) AS line, generate_subscripts(pieces, 1) AS line_no FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines),
common AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed
    WHERE length(line_key) >= 40 GROUP BY line_key HAVING count(DISTINCT doc_id) >= 5)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id <> keeper) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (doc_id = coalesce(keeper, doc_id)), ''))
           AS kept_sha256
FROM keyed LEFT JOIN common USING (line_key)
GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([concat_ws(' ', words[i], words[i + 1], words[i + 2], words[i + 3], words[i + 4])
                   FOR i IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
meetings AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS shared
    FROM shingles AS one JOIN shingles AS other USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM meetings JOIN sizes AS one ON one.doc_id = a JOIN sizes AS other ON other.doc_id = b
    WHERE 100 * shared >= 85 * (one.n_shingles + other.n_shingles - shared)),
reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = member)
SELECT doc_id, n_shingles, min(member) AS component_id, doc_id = min(member) AS kept
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
"""
