-- Users with at least ten views of a product.
SELECT user_id, count(product_id) AS product_cnt
FROM product_views
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING count(product_id) >= 10
