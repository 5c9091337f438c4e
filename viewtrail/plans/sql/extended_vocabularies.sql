-- The stored vocabularies, followed by the current tokens that they lack.
WITH stored AS (
    SELECT feature, token, vocab_id
    FROM $stored_tokens
    WHERE token IS NOT NULL
      AND feature IN ('item_id', 'product_id', 'first_class_id', 'second_class_id', 'third_class_id', 'brand_id',
                      'user_id', 'user_type', 'member_level')
)
SELECT *, false AS is_new FROM stored
UNION ALL
SELECT feature, token, coalesce(last_id, 0) + row_number() OVER (PARTITION BY feature ORDER BY vocab_id), true
FROM $vocabularies
ANTI JOIN stored USING (feature, token)
LEFT JOIN (SELECT feature, max(vocab_id) AS last_id FROM stored GROUP BY feature) USING (feature)
