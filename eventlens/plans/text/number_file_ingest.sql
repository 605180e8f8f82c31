SELECT line_text,
       CASE WHEN regexp_full_match(line_text, '[+-]?[0-9]+')
            THEN TRY_CAST(line_text AS INTEGER) END AS parsed,
       CAST(parsed AS BIGINT) + 1 AS incremented
FROM text_lines
WHERE starts_with(file_name, 'numbers/')
