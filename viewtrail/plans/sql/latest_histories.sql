-- Every user's last twenty distinct views of catalogued products, oldest first and padded.
SELECT user_id,
       list_resize(list(item_id ORDER BY event_time, product_id), 20, '0_0_0_0_0') AS hist_ids,
       count(*)::INT AS hist_len,
       max(event_time) AS last_viewed
FROM (
    SELECT *
    FROM (SELECT DISTINCT user_id, event_time, product_id FROM product_views) JOIN $product_keys USING (product_id)
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, product_id DESC) <= 20
)
GROUP BY user_id
