WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest(list_transform(range(greatest(len(words) - 3, 1)), lambda i: words[i + 1:i + 4])) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT ours.doc_id, theirs.doc_id AS other_id, count(*) AS n_shared
    FROM shingles AS ours JOIN shingles AS theirs USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT shared.doc_id, other_id
    FROM shared JOIN sizes AS ours USING (doc_id) JOIN sizes AS theirs ON theirs.doc_id = other_id
    WHERE 100 * n_shared >= 80 * (ours.n_shingles + theirs.n_shingles - n_shared)
), reached (doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, n_shingles, min(other_id) AS component_id, doc_id = min(other_id) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
