WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), lines AS (
    SELECT *, regexp_extract_all(regexp_replace(lower(line), '[0-9]+', '0', 'g'), '[^\x20\x09-\x0D]+')
                  AS normalised
    FROM (SELECT doc_id, source, md5(body) AS content, unnest(split(body, chr(10))) AS line FROM texts)
    WHERE len(normalised) > 0
), judged_lines AS (
    SELECT *, count(DISTINCT content) OVER (PARTITION BY source, normalised) AS holders,
           holders > 5 AND 100 * holders > (
               SELECT count(DISTINCT body) FROM texts WHERE source IS NOT DISTINCT FROM lines.source
           ) OR (holders >= 20 AND len(normalised) >= 3) AS is_removed
    FROM lines
), line_counts AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS repeated,
           count(*) FILTER (is_removed) AS removed,
           sum(len(normalised)) FILTER (is_removed) AS removed_words
    FROM judged_lines
    GROUP BY doc_id
), runs AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS start,
           unnest([words[i : i + 7] FOR i IN range(1, len(words) - 6)]) AS run
    FROM texts
), repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS repeat_words
    FROM (FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(8) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       coalesce(repeated, 0) AS n_dup_lines,
       coalesce(repeat_words, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND 100 * coalesce(removed_words, 0) <= 60 * n_words AS kept,
       coalesce(removed, 0) AS n_removed_lines,
       CAST(coalesce(removed_words, 0) AS BIGINT) AS n_removed_words
FROM texts LEFT JOIN line_counts USING (doc_id) LEFT JOIN repeats USING (doc_id)
