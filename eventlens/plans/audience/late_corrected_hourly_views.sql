WITH judged AS (
    SELECT url,
           date_trunc('hour', view_time AT TIME ZONE 'UTC') AS window_start,
           max(view_time AT TIME ZONE 'UTC') OVER earlier
               >= window_start + INTERVAL 3599999 MILLISECOND AS is_late
    FROM page_views
    WHERE view_time IS NOT NULL
    WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT url, window_start,
       count(*) FILTER (is_late IS NOT TRUE) AS on_time_views,
       count(*) FILTER (is_late) AS late_views,
       count(*) AS views
FROM judged
GROUP BY url, window_start
