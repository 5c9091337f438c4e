"""Synthetic documents and pure-Python reference implementations of the corpus operators."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

from pyspark.sql.functions import lit

# Names that operators use for output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = "_blob _cell _id _key _row_id anchors blob ids n_words node score secrets shard size slot x.y".split()


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}é" for _ in range(num_words))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank and very long texts, null and duplicate ids, and duplicate rows."""
    texts = [
        None,
        "",
        " \n\t",
        "one",
        "x" * 70_000,
        generate_text(901, 60_000),
        "日本語 😀 Ünï\x00code",
    ]
    duplicate_row = (908, generate_text(902, 50))
    return [
        *enumerate(texts, 900),
        duplicate_row,
        duplicate_row,
        (None, generate_text(903, 50)),
        (909, generate_text(904, 50)),
        (909, generate_text(905, 50)),
    ]


def create_documents_df(spark, rows, clashing: bool = False):
    docs = spark.createDataFrame(list(rows), "doc_id bigint, text string")
    return (
        docs.withColumns({name: lit("own") for name in CONFLICTING_COLUMN_NAMES})
        if clashing
        else docs
    )


def collect_row_counts(df, *columns) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(words: list[str], length: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def expected_benchmark_overlap(texts, items, window=10):
    """Yield the word count, matched word positions and sorted matching benchmark item ids for each text."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))

    items_by_ngram = defaultdict(set)
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for ngram in sliding_windows(words, min(window, len(words))) if words else []:
            items_by_ngram[ngram].add(item_id)
    lengths = set(map(len, items_by_ngram))
    for words in map(tokenize, texts):
        matches = [
            (start, ngram)
            for n in lengths
            for start, ngram in enumerate(sliding_windows(words, n))
            if ngram in items_by_ngram
        ]
        matched_positions = {
            pos for start, ngram in matches for pos in range(start, start + len(ngram))
        }
        item_ids = {
            str(item_id)
            for _, ngram in matches
            for item_id in items_by_ngram[ngram]
            if item_id is not None
        }
        yield len(words), sorted(matched_positions), sorted(item_ids)


def expected_deduplicated_words(texts, window):
    """Yield each text's word count and the words not covered by any repeated n-gram."""
    tokenized_texts = [split_words(text) for text in texts]
    ngram_counts = Counter(
        ngram for words in tokenized_texts for ngram in sliding_windows(words, window)
    )
    for words in tokenized_texts:
        starts = [
            start
            for start, ngram in enumerate(sliding_windows(words, window))
            if ngram_counts[ngram] > 1
        ]
        removed_positions = {
            pos for start in starts for pos in range(start, start + window)
        }
        yield len(words), [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]


def shingle_set(text, length):
    words = split_words(lower_ascii(text))
    return frozenset(sliding_windows(words, min(length, len(words))) if words else [])


def find_similar_pairs(sets, threshold):
    """Return the Jaccard similarities that meet the threshold, keyed by pair of set indices."""
    similarities = {}
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if overlap := len(left & right):
            similarities[i, j] = Fraction(overlap, len(left) + len(right) - overlap)
    return {
        pair: float(value)
        for pair, value in similarities.items()
        if value >= Fraction(str(threshold))
    }


def find_connected_components(num_nodes, edges):
    """Return each node's connected component as a set of nodes."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        merged = components[src] | components[dst]
        for node in merged:
            components[node] = merged
    return components


def expected_near_duplicate_rows(rows, length, threshold) -> Counter:
    shingle_sets = [shingle_set(text, length) for _, text in rows]
    components = find_connected_components(
        len(rows), find_similar_pairs(shingle_sets, threshold)
    )
    component_ids = [
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    return Counter(
        zip((doc_id for doc_id, _ in rows), map(len, shingle_sets), component_ids)
    )


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
