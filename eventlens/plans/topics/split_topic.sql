WITH messages AS (
    SELECT DISTINCT partition_no, msg_offset, try(decode(msg_value)) AS payload
    FROM topic_messages
    WHERE topic = 'rates'
), parsed AS (
    SELECT *,
           CASE WHEN json_valid(payload) THEN payload END AS document,
           TRY_CAST(document ->> '$.id' AS BIGINT) AS id,
           TRY_CAST(document ->> '$.timestamp' AS BIGINT) AS ts_ms,
           json_type(document, '$.id') AS id_type,
           coalesce(json_type(document, '$.timestamp'), 'NULL') AS ts_type
    FROM messages
), ticks AS (
    SELECT partition_no, msg_offset, id, ts_ms
    FROM parsed
    WHERE id IS NOT NULL AND id_type IN ('BIGINT', 'UBIGINT')
      AND (ts_type = 'NULL' OR ts_ms IS NOT NULL AND ts_type IN ('BIGINT', 'UBIGINT'))
)
SELECT partition_no, msg_offset,
       CASE WHEN id % 2 = 0 THEN 'test2' ELSE 'test1' END AS out_topic,
       CAST(id AS VARCHAR) AS out_key,
       CAST(CASE WHEN id % 2 = 0 THEN json_object('id', id, 'timestamp', ts_ms)
                 ELSE json_object('id', id) END AS VARCHAR) AS out_value
FROM ticks
