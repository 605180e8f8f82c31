WITH rules AS (
    SELECT *, lead(seq) OVER (PARTITION BY rule_name ORDER BY seq) AS replaced_at
    FROM pattern_rules
), tested AS (
    SELECT rule_name, first_shape, second_shape, i.*
    FROM shape_events i JOIN rules r ON i.seq >= r.seq
    WHERE replaced_at IS NULL OR i.seq < replaced_at
)
SELECT o.rule_name, o.color,
       o.seq AS first_seq, o.shape AS first_item_shape,
       c.seq AS second_seq, c.shape AS second_item_shape
FROM (SELECT * FROM tested WHERE shape = first_shape) o
ASOF JOIN (SELECT * FROM tested WHERE shape = second_shape) c
  ON o.rule_name = c.rule_name AND o.color = c.color AND o.seq < c.seq
