WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER along, lead(word, 2) OVER along) AS shingle
    FROM placed
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlap AS (
    SELECT one.doc_id, other.doc_id AS other_id, count(*) AS shared
    FROM shingles one JOIN shingles other USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT overlap.doc_id, other_id
    FROM overlap JOIN sizes one USING (doc_id) JOIN sizes other ON other.doc_id = other_id
    WHERE 100 * shared >= 85 * (one.n_shingles + other.n_shingles - shared)
), reached AS (
    SELECT doc_id, doc_id AS root FROM documents
    UNION
    SELECT other_id, root FROM reached JOIN links USING (doc_id) WHERE root < other_id
)
SELECT doc_id, n_shingles, min(root) AS component_id, doc_id = min(root) AS kept
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
