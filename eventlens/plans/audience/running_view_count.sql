SELECT seq, user_name, view_time AT TIME ZONE 'UTC' AS view_time,
       row_number() OVER (PARTITION BY user_name ORDER BY seq) AS view_no
FROM page_views
