-- Each distinct pair of keys, and whether its item key stands for the product.
SELECT item_id, store_item_id, product_id, count(*) AS n_rows,
       item_id = max(item_id) OVER (PARTITION BY product_id) AS is_greatest
FROM $keyed_catalog
GROUP BY item_id, store_item_id, product_id
