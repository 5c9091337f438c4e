-- The stored id of every token of an example, 0 if it has none: 3 user fields, then 5 pieces for each of 26 keys.
WITH examples AS (
    SELECT example_id, hist_len,
           [user_id, user_type, member_level] || flatten(
               list_transform(hist_ids || label_ids, lambda item: list_resize(string_split(item, '_'), 5, ''))
           ) AS tokens
    FROM $valid_train_examples
),
tokens AS (
    SELECT *,
           if(place <= 3,
              ['user_id', 'user_type', 'member_level'][place],
              ['product_id', 'first_class_id', 'second_class_id', 'third_class_id', 'brand_id'][(place - 4) % 5 + 1]
           ) AS feature
    FROM (SELECT example_id, hist_len, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM examples)
)
SELECT example_id, codes[1:3] AS user_codes, codes[4:103] AS hist_codes, codes[104:108] AS item_codes,
       codes[109:] AS neg_codes, hist_len
FROM (
    SELECT example_id, hist_len, list(coalesce(vocab_id, 0) ORDER BY place) AS codes
    FROM tokens LEFT JOIN $stored_tokens USING (feature, token)
    GROUP BY example_id, hist_len
)
