-- Each valid test example's history and target, with catalogue names.
WITH examples AS (
    SELECT example_id, hist_len, hist_ids[1:hist_len] || label_ids[1:1] AS items
    FROM $checked_examples
    WHERE split = 'test' AND status = 'valid'
)
SELECT example_id, pos, pos = hist_len AS is_target, item_id, names.* EXCLUDE (product)
FROM (SELECT *, unnest(items) AS item_id, (generate_subscripts(items, 1) - 1)::INT AS pos FROM examples)
LEFT JOIN $product_names AS names ON product = split_part(item_id, '_', 1)
