SELECT account_id,
       lag(seq) OVER arrival AS small_seq,
       lag(amount) OVER arrival AS small_amount,
       seq AS large_seq,
       amount AS large_amount,
       ts_ms AS large_ts_ms
FROM card_transactions
WHERE account_id IS NOT NULL AND ts_ms IS NOT NULL
WINDOW arrival AS (PARTITION BY account_id ORDER BY seq)
QUALIFY small_amount < 1 AND amount > 500 AND NOT isnan(amount)
    AND ts_ms - lag(ts_ms) OVER arrival <= 3600000
