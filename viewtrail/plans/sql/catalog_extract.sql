-- The catalogue as it is extracted: every row, without the store.
SELECT * EXCLUDE (store_id)
FROM product_catalog
