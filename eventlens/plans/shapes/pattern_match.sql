WITH rules AS (
    SELECT * FROM pattern_rules QUALIFY seq = max(seq) OVER (PARTITION BY rule_name)
), openers AS (
    SELECT rule_name, i.* FROM shape_events i JOIN rules ON shape = first_shape
), closers AS (
    SELECT rule_name, i.* FROM shape_events i JOIN rules ON shape = second_shape
)
SELECT o.rule_name, o.color, o.seq AS first_seq, c.seq AS second_seq,
       format('MATCH color: {}, shape: {} - color: {}, shape: {}',
              o.color, o.shape, c.color, c.shape) AS message
FROM openers o
ASOF JOIN closers c ON o.rule_name = c.rule_name AND o.color = c.color AND o.seq < c.seq
