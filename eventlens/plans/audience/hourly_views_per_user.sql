SELECT user_name,
       date_trunc('hour', view_time AT TIME ZONE 'UTC') + INTERVAL 1 HOUR AS window_end,
       count(url) AS url_count
FROM page_views
WHERE view_time IS NOT NULL
GROUP BY ALL
