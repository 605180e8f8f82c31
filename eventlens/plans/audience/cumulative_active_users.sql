WITH views AS (
    SELECT user_name,
           time_bucket(INTERVAL '1 second', view_time AT TIME ZONE 'UTC') AS seen,
           time_bucket(INTERVAL '5 minutes', view_time AT TIME ZONE 'UTC') AS period_start
    FROM page_views
    WHERE user_name IS NOT NULL AND view_time IS NOT NULL
), periods AS (
    SELECT period_start, min(seen) AS first_seen, max(seen) + INTERVAL 2 MINUTE AS final_tick
    FROM views
    GROUP BY period_start
), ticks AS (
    SELECT period_start,
           unnest(range(first_seen + INTERVAL 1 MINUTE, final_tick, INTERVAL 1 MINUTE)) AS tick,
           false AS is_final
    FROM periods
    UNION ALL
    SELECT period_start, final_tick, true FROM periods
)
SELECT period_start, tick, count(DISTINCT user_name) AS users, is_final
FROM ticks JOIN views USING (period_start)
WHERE seen <= tick
GROUP BY period_start, tick, is_final
