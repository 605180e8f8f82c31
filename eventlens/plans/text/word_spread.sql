WITH words AS (
    SELECT file_name, unnest(regexp_extract_all(lower(line_text), '[a-z0-9_]+')) AS word
    FROM text_lines
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY word, file_name) AS in_file FROM words
)
SELECT word,
       count(*) AS occurrences,
       count(DISTINCT file_name) AS files,
       max(in_file) AS most_in_one_file
FROM counted
GROUP BY word
