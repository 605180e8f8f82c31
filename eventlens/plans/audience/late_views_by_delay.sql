WITH arrivals AS (
    SELECT max(epoch_us(view_time)) OVER earlier
               - epoch_us(date_trunc('hour', view_time AT TIME ZONE 'UTC')) - 3599999000 AS overdue
    FROM page_views
    WHERE view_time IS NOT NULL
    WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT max_delay_ms,
       (SELECT count(*) FROM arrivals WHERE overdue >= max_delay_ms * 1000) AS late_views,
       (SELECT count(*) FROM arrivals) AS views
FROM (SELECT CAST(unnest([0, 60000, 600000, 3600000, 43200000]) AS BIGINT) AS max_delay_ms)
