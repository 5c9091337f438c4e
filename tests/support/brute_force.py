"""Unoptimised reference implementations of the models and searches, one example and one vector at a time."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cached_property
from pathlib import Path

import duckdb
import numpy as np

from viewtrail.plans.sql import load_statement

USER_FIELDS = ("user_id", "user_type", "member_level")
ITEM_KEY_FIELDS = (
    "product_id",
    "first_class_id",
    "second_class_id",
    "third_class_id",
    "brand_id",
)
STORE_KEY_FIELDS = ("product_id", "store_id", *ITEM_KEY_FIELDS[1:])
REQUEST_INPUTS = (*USER_FIELDS, "hist_item_id", "hist_len", "item_id")


def parse_key(
    key: str, features: Sequence[str] = ITEM_KEY_FIELDS
) -> list[tuple[str, str]]:
    return list(zip(features, key.split("_") + [""] * len(features)))


def get_product_id(key: str) -> str:
    return key.split("_")[0]


def l2_normalise(vector: np.ndarray) -> np.ndarray:
    return vector / math.sqrt(max(vector @ vector, 1e-12))


def softmax(scores: Sequence[float]) -> np.ndarray:
    exp_scores = np.exp(np.array(scores) - max(scores))
    return exp_scores / exp_scores.sum()


def sigmoid(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-score))


def top_k_items(
    queries: Sequence[np.ndarray],
    items: Sequence[dict],
    k: int,
    tie_break: str = "vocab_id",
) -> list[dict]:
    """Return the top `k` items by maximum inner product with any of `queries`, adding `rank` and `score`."""
    scored = [
        {**item, "score": max(float(query @ item["vec"]) for query in queries)}
        for item in items
    ]
    scored.sort(key=lambda item: (-item["score"], item[tie_break]))
    return [{**item, "rank": rank} for rank, item in enumerate(scored[:k], 1)]


def merge_top_k(hit_lists: Sequence[Sequence[dict]], k: int = 100) -> list[dict]:
    return sorted(
        (hit for hits in hit_lists for hit in hits),
        key=lambda hit: (-hit["score"], hit["vocab_id"]),
    )[:k]


def compute_click_metrics(clicks: Sequence[dict]) -> dict[str, float]:
    true_class_probs = np.clip(
        [row["prob"] if row["y"] else 1 - row["prob"] for row in clicks], 1e-7, 1 - 1e-7
    )
    return {
        "mean_prob": np.mean([row["prob"] for row in clicks]),
        "log_loss": -np.log(true_class_probs).mean(),
    }


def select_fields(row: dict, *names: str) -> dict:
    return {name: row[name] for name in names}


def parse_payload(payload: str | None) -> list[dict] | None:
    """Parse a ranking request into instances, or return None if it is malformed."""
    try:
        inputs = select_fields(
            json.loads(payload, parse_constant=int)["inputs"], *REQUEST_INPUTS
        )
        widths = {"hist_item_id": 20, "item_id": len(inputs["item_id"][0]) or 1}
    except (TypeError, ValueError, LookupError):
        return None
    for name, column in inputs.items():
        if not isinstance(column, list) or len(column) != len(inputs["item_id"]):
            return None
        expected_types = [int if name == "hist_len" else str] * widths.get(name, 1)
        if any(
            not isinstance(values, list) or list(map(type, values)) != expected_types
            for values in column
        ):
            return None
    instances = [
        {
            name: values if name in widths else values[0]
            for name, values in zip(inputs, instance)
        }
        for instance in zip(*inputs.values())
    ]
    return (
        instances
        if all(0 <= instance["hist_len"] <= 20 for instance in instances)
        else None
    )


class BruteForceReference:
    """Computes expected results from the Parquet tables in a directory."""

    def __init__(self, data_dir: str) -> None:
        self.database = duckdb.connect()
        self.database.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            self.database.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )

    def query(self, statement: str) -> list[dict]:
        return self.database.sql(statement).to_arrow_table().to_pylist()

    def sql(self, name: str) -> list[dict]:
        return self.query(load_statement(name))

    def examples(self, split: str = "test") -> list[dict]:
        rows = [
            row
            for row in self.sql("checked_examples")
            if (row["split"], row["status"]) == (split, "valid")
        ]
        return sorted(rows, key=lambda row: row["example_id"])

    def pairs(self) -> list[dict]:
        pairs = self.query(
            "FROM context_pairs WHERE target_id NOTNULL AND len(context_ids) = 3"
        )
        return [pair for pair in pairs if None not in pair["context_ids"]]

    def requests(self, table: str) -> list[dict]:
        return self.query(f"SELECT DISTINCT * FROM {table}")

    @cached_property
    def sequences(self) -> dict[int, list[int]]:
        """Product IDs per user, ordered by sequence position."""
        products_by_user = defaultdict(list)
        for step in sorted(self.sql("user_sequences"), key=lambda step: step["pos"]):
            products_by_user[step["user_id"]].append(step["product_id"])
        return dict(products_by_user)

    @cached_property
    def stored(self) -> dict[tuple[str, str | None], dict]:
        return {
            (row["feature"], row["token"]): row for row in self.sql("stored_tokens")
        }

    @cached_property
    def tensors(self) -> dict[str, np.ndarray]:
        rows = self.query(
            "SELECT tensor_name, list(vec ORDER BY row_no) AS matrix FROM layer_weights GROUP BY ALL"
        )
        return {row["tensor_name"]: np.array(row["matrix"]) for row in rows}

    def layer(self, vector: np.ndarray, name: str) -> np.ndarray:
        return vector @ self.tensors[name] + self.tensors[f"{name}_bias"][0]

    def known(self, column: str, feature: str, token: str | None) -> bool:
        return (
            token is not None
            and self.stored.get((feature, token), {}).get(column) is not None
        )

    def vector(
        self, column: str, feature: str, token: str | None, fallback: bool = False
    ) -> np.ndarray:
        if self.known(column, feature, token):
            return np.array(self.stored[feature, token][column])
        return np.array(self.stored[feature, None][column]) * fallback

    def user_fields(
        self, column: str, example: dict, fallback: bool = True
    ) -> np.ndarray:
        return np.concatenate(
            [self.vector(column, name, example[name], fallback) for name in USER_FIELDS]
        )

    def representation(self, key: str) -> np.ndarray:
        vectors = [
            self.vector("retrieval_vec", *field)
            for field in parse_key(key)
            if self.known("retrieval_vec", *field)
        ]
        return np.mean(vectors, axis=0) if vectors else np.zeros(32)

    def history(self, example: dict) -> np.ndarray:
        keys = example["hist_ids"][: example["hist_len"]]
        return np.array([self.representation(key) for key in keys]).reshape(-1, 32)

    @cached_property
    def items(self) -> list[dict]:
        rows = self.query(
            "SELECT token AS item_id, vocab_id FROM id_embeddings WHERE feature = 'item_id' ORDER BY 2"
        )
        return [
            {
                **row,
                "product_id": get_product_id(row["item_id"]),
                "vec": l2_normalise(self.representation(row["item_id"])),
            }
            for row in rows
        ]

    def route(self, batch: Sequence[dict]) -> tuple[np.ndarray, list[np.ndarray]]:
        """Run three dynamic routing iterations; return the final capsules and the shared logits before and after each."""
        histories = [
            self.history(example) @ self.tensors["bilinear"] for example in batch
        ]
        capsules = np.zeros((len(batch), 5, 32))
        logit_trace = [self.tensors["routing"]]
        for _ in range(3):
            updated_logits = logit_trace[-1].copy()
            for example_idx, projected in enumerate(histories):
                for interest in range(5 if len(projected) else 0):
                    weighted_sum = (
                        softmax(logit_trace[-1][interest, : len(projected)]) @ projected
                    )
                    sq_norm = weighted_sum @ weighted_sum
                    capsules[example_idx, interest] = (
                        weighted_sum
                        * sq_norm
                        / (1 + sq_norm)
                        / math.sqrt(sq_norm + 1e-8)
                    )
                    updated_logits[interest, : len(projected)] += (
                        projected @ capsules[example_idx, interest]
                    )
            logit_trace.append(updated_logits)
        return capsules, logit_trace

    def interests(
        self, batch: Sequence[dict], legacy: bool = False
    ) -> list[np.ndarray]:
        """Return five unnormalised interest vectors for each example."""

        def apply_tower(example: dict, capsule: np.ndarray) -> np.ndarray:
            history_mean = (
                []
                if legacy
                else self.history(example).sum(axis=0) / (example["hist_len"] + 1e-8)
            )
            vector = np.concatenate(
                [
                    self.user_fields("retrieval_vec", example, not legacy),
                    history_mean,
                    capsule,
                ]
            )
            for name in ["legacy1"] if legacy else ["user1", "user2"]:
                vector = np.maximum(self.layer(vector, name), 0)
            return vector

        return [
            np.array([apply_tower(row, capsule) for capsule in capsules])
            for row, capsules in zip(batch, self.route(batch)[0])
        ]

    def searched(self, legacy: bool = False) -> list[tuple[dict, list[list[dict]]]]:
        """Return each test example paired with the exact top 100 items for each of its interests."""
        examples = self.examples()
        hits = [
            [top_k_items([l2_normalise(vec)], self.items, 100) for vec in vecs]
            for vecs in self.interests(examples, legacy)
        ]
        return list(zip(examples, hits))

    def ranker_vector(self, key: str) -> np.ndarray:
        return np.concatenate(
            [
                self.vector("ranker_vec", *field, fallback=True)
                for field in parse_key(key)
            ]
        )

    def _attention_inputs(
        self, vectors: Iterable[np.ndarray]
    ) -> tuple[np.ndarray, ...]:
        """Return the positionally encoded items, and their queries, keys and values shaped (position, head, head_dim)."""
        items = np.array(list(vectors))
        for position, item in enumerate(items):
            angles = position / 10_000 ** (np.arange(0, 160, 2) / 160)
            item[0::2] += math.sqrt(160) * np.sin(angles)
            item[1::2] += math.sqrt(160) * np.cos(angles)
        queries = items @ self.tensors["wq"]
        keys = items @ self.tensors["wk"]
        return items, *[
            matrix.reshape(-1, 4, 40)
            for matrix in (queries, keys, keys @ self.tensors["wv"])
        ]

    def _feed_forward(self, vector: np.ndarray) -> np.ndarray:
        return (
            vector + np.maximum(vector @ self.tensors["ff1"], 0) @ self.tensors["ff2"]
        )

    def encoded(self, example: dict, num_blocks: int = 1) -> np.ndarray:
        def layer_norm(vector: np.ndarray) -> np.ndarray:
            normalised = (vector - vector.mean()) / math.sqrt(vector.var() + 1e-3)
            return (
                normalised * self.tensors["norm_gain"][0]
                + self.tensors["norm_shift"][0]
            )

        history = map(self.ranker_vector, example["hist_ids"][: example["hist_len"]])
        inputs = history if num_blocks == 1 else self.encoded(example, num_blocks - 1)
        items, queries, keys, values = self._attention_inputs(inputs)
        outputs = []
        for item, query in zip(items, queries):
            heads = [
                softmax(keys[:, head] @ query[head] / math.sqrt(40)) @ values[:, head]
                for head in range(4)
            ]
            outputs.append(
                layer_norm(self._feed_forward(layer_norm(item + np.concatenate(heads))))
            )
        return np.array(outputs)

    def additive_summary(self, example: dict) -> np.ndarray:
        items, queries, keys, values = self._attention_inputs(
            map(self.ranker_vector, example["hist_ids"])
        )
        attended = np.zeros_like(values)
        for position in range(example["hist_len"]):
            other_positions = [
                other for other in range(example["hist_len"]) if other != position
            ]
            for head in range(4):
                hidden = np.tanh(
                    queries[position, head]
                    + keys[other_positions, head]
                    + self.tensors["add_b"][0]
                )
                weights = (
                    softmax(hidden @ self.tensors["add_v"][0])
                    if other_positions
                    else np.full(20, 1 / 20)
                )
                attended[position, head] = (
                    weights @ values[other_positions or slice(None), head]
                )
        return np.mean(
            [self._feed_forward(row) for row in items + attended.reshape(20, 160)],
            axis=0,
        )

    def pooled_for(self, encoded: np.ndarray, key: str) -> dict[str, np.ndarray]:
        query, scores = self.ranker_vector(key), []
        for history_vec in encoded:
            attention_input = np.concatenate(
                [query, history_vec, query - history_vec, query * history_vec]
            )
            hidden = sigmoid(self.layer(attention_input, "pool1"))
            scores.append(self.layer(sigmoid(self.layer(hidden, "pool2")), "pool3")[0])
        return {"weights": softmax(scores), "vec": softmax(scores) @ encoded}

    def click_logits(self, example: dict, candidates: Sequence[str]) -> list[float]:
        user_vec = self.user_fields("ranker_vec", example)
        encoded = self.encoded(example)
        logits = []
        for key in candidates:
            vector = np.concatenate(
                [
                    user_vec,
                    self.ranker_vector(key),
                    self.pooled_for(encoded, key)["vec"],
                ]
            )
            for name in ("click1", "click2"):
                vector = np.maximum(self.layer(vector, name), 0)
            logits.append(self.layer(vector, "click3")[0])
        return logits

    @cached_property
    def clicks(self) -> list[dict]:
        """Ranker scores, with one row per test example and label."""
        rows = []
        for example in self.examples():
            for label_no, logit in enumerate(
                self.click_logits(example, example["label_ids"])
            ):
                label = {
                    "label_no": label_no,
                    "item_id": example["label_ids"][label_no],
                    "y": int(label_no == 0),
                }
                rows.append(example | label | {"logit": logit, "prob": sigmoid(logit)})
        return rows

    def store_slots(self, column: str, key: str) -> list[np.ndarray]:
        return [
            self.vector(column, *slot)
            for slot in [*parse_key(key, STORE_KEY_FIELDS), ("store_item_id", key)]
        ]

    def similarity_vector(self, key: str | None) -> np.ndarray:
        if key is None:
            return np.zeros(270)
        *attribute_vecs, item_vec = self.store_slots("target_vec", key)
        if not self.known("target_vec", "store_item_id", key):
            item_vec = self.tensors["structure"] @ np.concatenate(attribute_vecs)
        return l2_normalise(
            np.concatenate(
                [l2_normalise(vector) for vector in (*attribute_vecs, item_vec)]
            )
        )

    def rankings(self) -> list[dict]:
        """Return the expected responses to all well-formed ranking requests."""
        rows = []
        for request in self.requests("rank_requests"):
            batch = [
                {**row, "hist_ids": row["hist_item_id"]}
                for row in parse_payload(request["payload"]) or []
            ]
            for instance_no, (instance, interests) in enumerate(
                zip(batch, self.interests(batch))
            ):
                keys = enumerate(instance["item_id"])
                candidates = [
                    {"place": index, "vec": l2_normalise(self.representation(key))}
                    for index, key in keys
                ]
                for interest, interest_vec in enumerate(interests):
                    ranked = top_k_items(
                        [l2_normalise(interest_vec)],
                        candidates,
                        len(candidates),
                        "place",
                    )
                    rows.append(
                        {
                            "request_id": request["request_id"],
                            "instance_no": instance_no,
                            "interest": interest,
                            "received_at": request["received_at"],
                            "probs": [item["score"] for item in ranked],
                            "indices": [item["place"] for item in ranked],
                        }
                    )
        return rows
