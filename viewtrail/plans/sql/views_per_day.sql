-- Rows, users and products per UTC date.
SELECT make_timestamp(epoch_us(event_time))::DATE AS view_date,
       count(*) AS n_rows,
       count(DISTINCT user_id) AS n_users,
       count(DISTINCT product_id) AS n_products
FROM product_views
GROUP BY view_date
