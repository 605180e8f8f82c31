WITH gaps AS (
    SELECT user_name, view_time,
           epoch_us(view_time) - lag(epoch_us(view_time)) OVER in_time > 1800000000 AS after_pause
    FROM page_views
    WHERE user_name IS NOT NULL AND view_time IS NOT NULL
    WINDOW in_time AS (PARTITION BY user_name ORDER BY view_time)
), numbered AS (
    SELECT *,
           count(*) FILTER (after_pause) OVER (PARTITION BY user_name ORDER BY view_time) AS pauses
    FROM gaps
)
SELECT user_name,
       min(view_time) AT TIME ZONE 'UTC' AS session_start,
       max(view_time) AT TIME ZONE 'UTC' AS last_view,
       count(*) AS views
FROM numbered
GROUP BY user_name, pauses
