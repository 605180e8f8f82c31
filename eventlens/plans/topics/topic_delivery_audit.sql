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
), ids AS (
    SELECT id, count(*) AS messages, if(count(*) > 1, 'repeated', 'once') AS status
    FROM ticks
    GROUP BY id
), neighbours AS (
    SELECT *, lag(id) OVER in_order AS previous, lag(status) OVER in_order AS previous_status
    FROM ids
    WINDOW in_order AS (ORDER BY id)
), runs AS (
    SELECT *, count(if(previous + 1 = id AND previous_status = status, NULL, 1)) OVER (ORDER BY id)
                  AS run
    FROM neighbours
)
SELECT min(id) AS first_id, max(id) AS last_id, status, CAST(sum(messages) AS BIGINT) AS messages
FROM runs
GROUP BY run, status
UNION ALL
SELECT previous + 1, id - 1, 'missing', 0 FROM neighbours WHERE previous + 1 < id
