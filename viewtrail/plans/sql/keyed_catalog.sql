-- Every catalogue row of a product, with its item key and its store key.
SELECT * EXCLUDE (pieces),
       array_to_string(pieces[1:1] || pieces[3:], '_') AS item_id,
       array_to_string(pieces, '_') AS store_item_id
FROM (
    SELECT *,
           list_transform(
               [product_id::VARCHAR, store_id, category_id1, category_id2, category_id3, brand_id],
               lambda piece: coalesce(nullif(piece, ''), 'None')
           ) AS pieces
    FROM product_catalog
    WHERE product_id IS NOT NULL
)
