-- One row per label, with every key split into its pieces.
SELECT example_id, (place - 1)::INT AS label_no, user_id, user_type, member_level,
       list_transform(hist_ids, lambda item: split_part(item, '_', 1)) AS hist_product_id,
       list_transform(hist_ids, lambda item: split_part(item, '_', 2)) AS hist_first_class_id,
       list_transform(hist_ids, lambda item: split_part(item, '_', 3)) AS hist_second_class_id,
       list_transform(hist_ids, lambda item: split_part(item, '_', 4)) AS hist_third_class_id,
       list_transform(hist_ids, lambda item: split_part(item, '_', 5)) AS hist_brand_id,
       hist_len AS seq_length,
       split_part(item_id, '_', 1) AS product_id,
       split_part(item_id, '_', 2) AS first_class_id,
       split_part(item_id, '_', 3) AS second_class_id,
       split_part(item_id, '_', 4) AS third_class_id,
       split_part(item_id, '_', 5) AS brand_id,
       (place = 1)::INT AS y
FROM (SELECT *, unnest(label_ids) AS item_id, generate_subscripts(label_ids, 1) AS place FROM $valid_train_examples)
