WITH charges AS (
    SELECT * FROM card_transactions WHERE account_id IS NOT NULL AND ts_ms IS NOT NULL
), originals AS (
    SELECT account_id, ts_ms, amount, min(seq) AS seq FROM charges GROUP BY ALL
), live AS (
    SELECT seq, account_id, amount
    FROM charges
    WINDOW w AS (PARTITION BY account_id ORDER BY seq)
    QUALIFY lag(amount) OVER w < 1 AND amount > 500 AND NOT isnan(amount)
        AND ts_ms - lag(ts_ms) OVER w <= 3600000
), backfill AS (
    SELECT seq, account_id, amount
    FROM originals
    WINDOW w AS (PARTITION BY account_id ORDER BY ts_ms, seq)
    QUALIFY lag(amount) OVER w < 1 AND amount > 500 AND NOT isnan(amount)
        AND ts_ms - lag(ts_ms) OVER w <= 3600000
)
SELECT seq, account_id, amount,
       CASE WHEN live.seq IS NULL THEN 'backfill_only'
            WHEN backfill.seq IS NULL THEN 'live_only'
            ELSE 'both' END AS found_by
FROM live FULL JOIN backfill USING (seq, account_id, amount)
