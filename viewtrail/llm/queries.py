"""Queries that run each corpus operator on its full table, replacing large outputs with digests to compare runs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from viewtrail.llm.chat_formatting import render_perspectives, with_token_masks
from viewtrail.llm.corpus import read_corpus, text_or_empty
from viewtrail.llm.decontamination import find_benchmark_overlap
from viewtrail.llm.html_extraction import extract_main_text
from viewtrail.llm.jaccard_join import JaccardJoin
from viewtrail.llm.packing import tokenize_and_chunk, pack_chunks
from viewtrail.llm.secret_scan import BASE_RULES, DEFAULT_RULES, BlobLedger
from viewtrail.llm.sharding import assign_shards, document_key, document_size
from viewtrail.llm.substring_dedup import remove_repeated_passages
from viewtrail.llm.toxicity import score_toxicity, train_toxicity_model
from viewtrail.storage import resolve_output_folder

TOXICITY_THRESHOLD = 0.5


def is_held_out() -> Column:
    """Return a predicate selecting the 20% of documents held out as the test set."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words covered by benchmark 10-grams and the benchmark items matched."""
    overlap = find_benchmark_overlap(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("bigint").alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Return each document's secrets as kind:start:end. With an existing `ledger_dir`, only new texts are scanned.

    Base rules report the whole match, so an assignment's span runs from its name to the end of its value.
    """

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets,
                lambda secret: concat_ws(
                    ":", secret["kind"], secret["start"], secret["end"]
                ),
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    rules = [replace(rule, whole_match=rule in BASE_RULES) for rule in DEFAULT_RULES]
    ledger = BlobLedger(
        spark, resolve_output_folder(spark, ledger_dir, "secret-ledger"), rules
    )
    base_kinds = [rule.kind for rule in BASE_RULES]
    return ledger.scan(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on the labels that are not held out, and score every document."""
    docs = read_corpus(spark, data_dir, "documents")
    model = train_toxicity_model(
        docs, read_corpus(spark, data_dir, "labels").where(~is_held_out())
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words covered by duplicate 35-grams and hash the remaining text."""
    normalized_text = trim(regexp_replace("kept_text", r"\s\s+|[\x09-\x0D]", " "))
    return remove_repeated_passages(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def packed_chunks(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return each chunk's position in the packed 1024-token sequences, with a checksum of its token ids."""
    chunks = tokenize_and_chunk(
        read_corpus(spark, data_dir, "documents"), vocabulary=vocabulary
    )
    return pack_chunks(
        chunks.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign each document a shard and slot, balancing the shards by size in bytes."""
    doc_metadata = read_corpus(spark, data_dir, "documents").select(
        "doc_id",
        document_size().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        document_key().alias("key"),
    )
    return assign_shards(doc_metadata, shards, col("key"), col("size")).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, using Jaccard similarity >= 0.85 on four-word shingles."""
    return JaccardJoin(
        read_corpus(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    ).components()


def chat_perspectives(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Render each conversation once per participant, as text with loss spans and as token ids with a loss mask."""
    return with_token_masks(
        render_perspectives(read_corpus(spark, data_dir, "conversations")), vocabulary
    )
