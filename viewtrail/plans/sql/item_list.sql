-- The catalogue rows of popular products, numbered from the most viewed down.
SELECT row_number() OVER (
           ORDER BY user_cnt DESC, product_id, item_id, sku_id NULLS FIRST, product_name NULLS FIRST
       ) - 1 AS row_no,
       *
FROM (
    SELECT product_id, user_cnt, item_id, nullif(sku_id, '') AS sku_id, nullif(product_name, '') AS product_name
    FROM $keyed_catalog JOIN $product_popularity USING (product_id)
)
