-- All examples, each with the first way in which it breaks the fixed schema.
SELECT *,
       CASE
           WHEN user_id IS NULL OR user_type IS NULL OR member_level IS NULL THEN 'bad_user'
           WHEN hist_ids IS NULL OR len(hist_ids) <> 20 OR list_count(hist_ids) <> 20 THEN 'bad_history'
           WHEN label_ids IS NULL OR len(label_ids) <> 6 OR list_count(label_ids) <> 6 THEN 'bad_labels'
           WHEN hist_len IS NULL OR hist_len NOT BETWEEN 1 AND 20 THEN 'bad_length'
           ELSE 'valid'
       END AS status
FROM (SELECT 'train' AS split, * FROM train_examples UNION ALL BY NAME SELECT 'test' AS split, * FROM test_examples)
