-- Dense ids from 1: items and products by popularity, users by number, all else as text.
WITH items AS (SELECT * FROM $keyed_catalog JOIN $product_popularity USING (product_id)),
views AS $kept_views,
tokens AS (
    SELECT 'item_id' AS feature, rank AS place, item_id AS token FROM items
    UNION SELECT 'product_id', rank, product_id::VARCHAR FROM items
    UNION SELECT 'first_class_id', 0, category_id1 FROM items
    UNION SELECT 'second_class_id', 0, category_id2 FROM items
    UNION SELECT 'third_class_id', 0, category_id3 FROM items
    UNION SELECT 'brand_id', 0, brand_id FROM items
    UNION SELECT 'user_id', user_id, user_id::VARCHAR FROM views
    UNION SELECT 'user_type', 0, user_type FROM views
    UNION SELECT 'member_level', 0, member_level FROM views
)
SELECT feature, row_number() OVER (PARTITION BY feature ORDER BY place, token) AS vocab_id, token
FROM tokens
WHERE NOT regexp_full_match(token, '[\t-\r\x{85}\pZ]*')
