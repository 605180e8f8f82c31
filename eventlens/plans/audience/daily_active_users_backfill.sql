WITH firsts AS (
    SELECT CAST(view_time AT TIME ZONE 'Asia/Shanghai' AS DATE) AS local_day,
           min(hour(view_time AT TIME ZONE 'Asia/Shanghai')) AS first_hour
    FROM page_views
    WHERE user_name IS NOT NULL AND view_time IS NOT NULL
    GROUP BY local_day, user_name
), hours AS (
    SELECT local_day, first_hour, unnest(range(24)) AS local_hour FROM firsts
)
SELECT local_day,
       CAST(local_hour AS INTEGER) AS local_hour,
       (local_day + to_hours(local_hour + 1)) AT TIME ZONE 'Asia/Shanghai' AT TIME ZONE 'UTC'
           AS hour_end,
       count(*) FILTER (first_hour = local_hour) AS new_users,
       count(*) FILTER (first_hour <= local_hour) AS users
FROM hours
GROUP BY local_day, hours.local_hour
