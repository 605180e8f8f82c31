WITH messages AS (
    SELECT DISTINCT partition_no, msg_offset, try(decode(msg_value)) AS payload
    FROM topic_messages
    WHERE topic = 'order_rows'
), fields AS (
    SELECT partition_no, msg_offset,
           [regexp_replace(f, '^"(.*)"$', '\1') FOR f IN string_split(payload, ',')] AS field,
           TRY_CAST(field[1] AS BIGINT) AS user_id,
           TRY_CAST(field[2] AS DOUBLE) AS price,
           TRY_CAST(field[3] AS INTEGER) AS quantity
    FROM messages
)
SELECT partition_no, msg_offset, user_id, price, quantity, price * quantity AS cost
FROM fields
WHERE len(field) = 3
  AND (field[1] = '' OR user_id IS NOT NULL AND regexp_full_match(field[1], ' *[+-]?\d+ *'))
  AND (field[2] = '' OR isfinite(price) AND regexp_full_match(field[2], ' *[-+.\deE]+ *'))
  AND (field[3] = '' OR quantity IS NOT NULL AND regexp_full_match(field[3], ' *[+-]?\d+ *'))
