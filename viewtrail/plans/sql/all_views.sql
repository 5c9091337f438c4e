-- The view log as it is landed: every row, unchanged.
SELECT user_id, user_type, member_level, event_time, product_id
FROM product_views
