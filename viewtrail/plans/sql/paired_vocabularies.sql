-- The item and the product that each stored id stands for.
SELECT vocab_id, item_id, product_id, coalesce(split_part(item_id, '_', 1) = product_id, false) AS aligned
FROM (SELECT vocab_id, token AS item_id FROM id_embeddings WHERE feature = 'item_id')
FULL JOIN (SELECT vocab_id, token AS product_id FROM id_embeddings WHERE feature = 'product_id') USING (vocab_id)
