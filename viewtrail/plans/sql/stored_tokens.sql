-- Both embedding tables as one lookup.
SELECT * FROM id_embeddings
UNION ALL BY NAME
SELECT * FROM attr_embeddings
