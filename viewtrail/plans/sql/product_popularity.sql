-- Catalogued products with at least ten views by a user, ranked by that count.
SELECT product_id, count(user_id) AS user_cnt,
       row_number() OVER (ORDER BY count(user_id) DESC, product_id) AS rank
FROM product_views
WHERE product_id IN (SELECT product_id FROM product_catalog)
GROUP BY product_id
HAVING count(user_id) >= 10
