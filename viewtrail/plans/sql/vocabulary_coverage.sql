-- Per feature, the views and distinct tokens of the log, and how many of each are not stored.
WITH features AS (
    SELECT *
    FROM unnest(['user_id', 'user_type', 'member_level', 'product_id', 'first_class_id', 'second_class_id',
                 'third_class_id', 'brand_id']) WITH ORDINALITY AS listed(feature, place)
),
views AS (
    SELECT [user_id::VARCHAR, user_type, member_level, product_id::VARCHAR]
               || coalesce(string_split(item_id, '_')[2:5], []) AS tokens
    FROM product_views LEFT JOIN $product_keys USING (product_id)
)
SELECT feature,
       count(token) AS n_views,
       count(DISTINCT token) AS n_tokens,
       count(token) FILTER (vocab_id IS NULL) AS unknown_views,
       count(DISTINCT token) FILTER (vocab_id IS NULL) AS unknown_tokens
FROM features
LEFT JOIN (SELECT unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM views) USING (place)
LEFT JOIN $stored_tokens USING (feature, token)
GROUP BY feature
