WITH pieces AS (
    SELECT seq, string_split(rtrim(region_name, ' '), ' ') AS words
    FROM shop_orders
    WHERE NOT regexp_full_match(region_name, ' +')
), words AS (
    SELECT seq, generate_subscripts(words, 1) AS word_no, unnest(words) AS word FROM pieces
)
SELECT seq, region_name, CAST(word_no AS INTEGER) AS word_no, word,
       CAST(length(regexp_replace(word, '[\x{10000}-\x{10FFFF}]', '..', 'g')) AS INTEGER)
           AS word_length
FROM shop_orders LEFT JOIN words USING (seq)
