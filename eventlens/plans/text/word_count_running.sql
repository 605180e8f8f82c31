SELECT word, row_number() OVER (PARTITION BY word) AS running_count
FROM (SELECT unnest(regexp_extract_all(lower(line_text), '[a-z0-9_]+')) AS word FROM text_lines)
