SELECT 'counter' AS counter_name, count(*) AS counter_value
FROM text_lines
