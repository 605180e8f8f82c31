SELECT word, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS word FROM documents)
GROUP BY word
