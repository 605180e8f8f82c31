WITH RECURSIVE texts AS (
    SELECT doc_id,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
           regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i : i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))])
               AS shingle
    FROM texts
    WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id AS here, b.doc_id AS there
    FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY here, there, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, there FROM reached JOIN links ON other = here
)
SELECT doc_id,
       (SELECT count(*) FROM shingles WHERE doc_id = reached.doc_id) AS n_shingles,
       min(other) AS component_id,
       doc_id = min(other) AS kept
FROM reached
GROUP BY doc_id
