SELECT url_count, count(*) AS users
FROM (SELECT count(url) AS url_count FROM page_views GROUP BY user_name)
GROUP BY url_count
