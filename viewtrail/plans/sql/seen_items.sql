-- How often each key is history, target and negative.
WITH examples AS $valid_train_examples,
uses AS (
    SELECT unnest(hist_ids) AS item_id, 'history' AS used_as FROM examples
    UNION ALL SELECT label_ids[1], 'target' FROM examples
    UNION ALL SELECT unnest(label_ids[2:]), 'negative' FROM examples
)
SELECT item_id,
       list_resize(string_split(item_id, '_'), 5, '') AS pieces,
       CASE WHEN regexp_full_match(pieces[1], '[0-9]{1,18}') THEN pieces[1]::BIGINT END AS product_no,
       count(*) FILTER (used_as = 'history') AS n_history,
       count(*) FILTER (used_as = 'target') AS n_target,
       count(*) FILTER (used_as = 'negative') AS n_negative
FROM uses
GROUP BY item_id
