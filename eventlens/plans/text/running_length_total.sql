SELECT seq,
       CAST(length(regexp_replace(line_text, '[\x{10000}-\x{10FFFF}]', '..', 'g')) AS INTEGER)
           AS line_length,
       CAST(sum(line_length) OVER (ORDER BY seq) AS BIGINT) AS total_length
FROM text_lines
