-- Every viewed product's count and last view, and whether it qualifies for training.
SELECT product_id, count(*) AS user_cnt, max(event_time) AS last_viewed,
       count(*) >= 10 AND product_id IN (SELECT product_id FROM $product_keys) AS qualifies
FROM product_views
WHERE user_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY product_id
