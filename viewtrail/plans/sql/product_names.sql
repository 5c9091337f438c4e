-- The names of each product's first stock unit.
SELECT product_id::VARCHAR AS product, product_name, category_name1, category_name2, category_name3, brand_name
FROM product_catalog
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY sku_id NULLS LAST, product_name NULLS LAST, category_name1 NULLS LAST, category_name2 NULLS LAST,
             category_name3 NULLS LAST, brand_name NULLS LAST
) = 1
