"""Schema definitions for the input tables."""

_EXAMPLES = (
    "example_id bigint, user_id string, user_type string, member_level string, "
    "hist_ids array<string>, label_ids array<string>, hist_len int"
)
_EMBEDDINGS = (
    "feature string, token string, vocab_id bigint, retrieval_vec array<float>, ranker_vec array<float>, "
    "target_vec array<float>, context_vec array<float>"
)

SCHEMAS = {
    "product_views": "user_id bigint, user_type string, member_level string, event_time timestamp, product_id bigint",
    "product_catalog": (
        "product_id bigint, sku_id string, product_name string, category_id1 string, category_name1 string, "
        "category_id2 string, category_name2 string, category_id3 string, category_name3 string, "
        "brand_id string, brand_name string, store_id string"
    ),
    "train_examples": _EXAMPLES,
    "test_examples": _EXAMPLES,
    "context_pairs": "pair_id bigint, target_id string, context_ids array<string>",
    "record_files": "file_path string, file_bytes binary",
    "rank_requests": "request_id bigint, received_at timestamp, payload string",
    "basket_requests": (
        "request_id bigint, received_at timestamp, item_id array<string>, recommend_item_id array<string>"
    ),
    "id_embeddings": _EMBEDDINGS,
    "attr_embeddings": _EMBEDDINGS,
    "layer_weights": "tensor_name string, row_no int, vec array<float>",
}

# Columns the dataset job selects from its two source tables.
VIEW_COLUMNS = ("user_id", "user_type", "member_level", "event_time", "product_id")
CATALOG_COLUMNS = (
    "product_id",
    "sku_id",
    "product_name",
    "category_id1",
    "category_name1",
    "category_id2",
    "category_name2",
    "category_id3",
    "category_name3",
    "brand_id",
    "brand_name",
)
# User features used by the models.
USER_FIELDS = ("user_id", "user_type", "member_level")
# Primary key of the vocabulary and embedding tables.
TOKEN_KEY = ["feature", "token"]
