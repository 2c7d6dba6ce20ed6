"""DuckDB equivalents of the corpus queries that can be fully expressed in SQL."""

EXACT_DUPLICATE_GROUPS = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM normalised WINDOW same AS (PARTITION BY text)"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), numbered AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), shingles AS (
    SELECT DISTINCT doc_id,
           string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
               AS shingle
    FROM numbered QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlaps_found AS (
    SELECT one.doc_id AS source, other.doc_id AS target, count(*) AS common
    FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL
), links AS (
    SELECT source, target
    FROM overlaps_found JOIN sizes one ON one.doc_id = source JOIN sizes other ON other.doc_id = target
    WHERE 100 * common >= 85 * (one.n_shingles + other.n_shingles - common)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, target FROM reach JOIN links ON source = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles"""
