-- The keys that stand for each catalogued product.
SELECT product_id, max(item_id) AS item_id, max(store_item_id) AS store_item_id
FROM $keyed_catalog
GROUP BY product_id
