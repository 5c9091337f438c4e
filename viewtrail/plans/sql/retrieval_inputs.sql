-- Target apart from negatives, and histories that were padded in front turned round.
SELECT example_id, user_id, user_type, member_level,
       if(was_reversed, list_reverse(hist_ids), hist_ids) AS hist_item_id,
       hist_len, label_ids[1] AS item_id, label_ids[2:] AS neg_item_id, was_reversed
FROM (SELECT *, hist_ids[1] = '0_0_0_0_0' AND hist_ids[20] <> '0_0_0_0_0' AS was_reversed FROM $valid_train_examples)
