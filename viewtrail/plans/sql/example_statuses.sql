-- Whether the models can read each example.
SELECT split, example_id, status
FROM $checked_examples
