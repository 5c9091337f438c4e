-- The training examples that the models can read.
SELECT * EXCLUDE (split, status)
FROM $checked_examples
WHERE split = 'train' AND status = 'valid'
