WITH so_far AS (
    SELECT seq, user_name, count(url) OVER (PARTITION BY user_name ORDER BY seq) AS url_count
    FROM page_views
), steps AS (
    SELECT *, lag(url_count) OVER arrival AS previous, row_number() OVER arrival AS row_no
    FROM so_far
    WINDOW arrival AS (PARTITION BY user_name ORDER BY seq)
)
SELECT seq, true AS is_add, user_name, url_count
FROM steps WHERE row_no = 1 OR url_count <> previous
UNION ALL
SELECT seq, false, user_name, previous
FROM steps WHERE row_no > 1 AND url_count <> previous
