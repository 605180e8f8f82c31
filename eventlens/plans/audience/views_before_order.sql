SELECT o.seq AS order_seq,
       count(v.seq) OVER (PARTITION BY o.seq) AS views,
       v.seq AS last_view_seq,
       v.url AS last_url
FROM shop_orders o
LEFT JOIN page_views v
  ON v.user_name = o.user_name
 AND epoch_us(v.view_time) BETWEEN epoch_us(o.order_time) - 1800000000 AND epoch_us(o.order_time)
QUALIFY row_number() OVER (PARTITION BY o.seq ORDER BY v.view_time DESC, v.seq DESC) = 1
