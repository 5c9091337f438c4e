"""Input feature definitions for the retrieval and click models."""

from viewtrail.functions.keys import ITEM_KEY_FIELDS
from viewtrail.operators.features import DenseFeature, SparseFeature
from viewtrail.schemas import USER_FIELDS

KEY_FIELD_WIDTH = 32
ITEM_WIDTHS = dict.fromkeys(ITEM_KEY_FIELDS, KEY_FIELD_WIDTH)
USER_WIDTHS = {"user_id": 32, "user_type": 8, "member_level": 8}


def item_feature(name: str) -> SparseFeature:
    """Define a feature for a column of item keys. All such features share the vocabularies of the five key fields."""
    return SparseFeature(
        name,
        vocabulary="item_id",
        attributes=ITEM_KEY_FIELDS,
        masked=True,
        width=KEY_FIELD_WIDTH,
    )


USER_FEATURES = tuple(
    SparseFeature(name, width=USER_WIDTHS[name]) for name in USER_FIELDS
)
HISTORY_FEATURE = item_feature("hist_ids")
LABELS_FEATURE = item_feature("label_ids")
ITEM_FEATURE = item_feature("item_id")

# The columns produced by `to_retrieval_inputs`.
RETRIEVAL_FEATURES = (
    *USER_FEATURES,
    item_feature("hist_item_id"),
    DenseFeature("hist_len"),
    ITEM_FEATURE,
    item_feature("neg_item_id"),
)
