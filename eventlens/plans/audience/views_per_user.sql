SELECT user_name, count(url) AS url_count
FROM page_views
GROUP BY user_name
