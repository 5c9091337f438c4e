-- The ranker vectors of each vocabulary item's pieces, side by side; an unknown piece takes the fallback.
WITH stored AS $stored_tokens,
pieces AS (
    SELECT token AS item_id,
           unnest(range(5)) AS place,
           unnest(['product_id', 'first_class_id', 'second_class_id', 'third_class_id', 'brand_id']) AS piece_of,
           unnest(list_resize(string_split(token, '_'), 5, '')) AS piece
    FROM id_embeddings
    WHERE feature = 'item_id'
)
SELECT item_id,
       count(own.ranker_vec)::INT AS n_known,
       flatten(list(coalesce(own.ranker_vec, fallback.ranker_vec) ORDER BY place))::DOUBLE[] AS vec
FROM pieces
LEFT JOIN stored AS own ON own.feature = piece_of AND own.token = piece
JOIN stored AS fallback ON fallback.feature = piece_of AND fallback.token IS NULL
GROUP BY item_id
