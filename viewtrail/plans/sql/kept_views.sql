-- The views by active users of popular products.
SELECT *
FROM $all_views
WHERE user_id IN (SELECT user_id FROM $active_users)
  AND product_id IN (SELECT product_id FROM $product_popularity)
