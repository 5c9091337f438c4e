-- Each step from the eleventh on, with the padded keys of the twenty steps before it.
SELECT user_id, pos, list_resize(history, 20, '0_0_0_0_0') AS hist_ids, len(history)::INT AS hist_len,
       item_id AS target_id
FROM (
    SELECT *,
           list(item_id) OVER (PARTITION BY user_id ORDER BY pos ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS history
    FROM $user_sequences JOIN $product_keys USING (product_id)
)
WHERE pos >= 10
