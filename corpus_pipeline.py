"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing the corpus tables. Every stage
except the last returns the `documents` columns and drops any others. Handling of null, empty and duplicate rows is
defined by each stage's operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, when

from viewtrail.llm.corpus import DOCUMENT_COLUMNS, read_corpus
from viewtrail.llm.decontamination import find_benchmark_overlap
from viewtrail.llm.jaccard_join import JaccardJoin
from viewtrail.llm.packing import tokenize_and_chunk, pack_chunks
from viewtrail.llm.queries import TOXICITY_THRESHOLD, is_held_out
from viewtrail.llm.scratch import ScratchDirectory
from viewtrail.llm.secret_scan import BlobLedger, redact
from viewtrail.llm.toxicity import score_toxicity, train_toxicity_model
from viewtrail.storage import resolve_output_folder


def _select_document_columns(df: DataFrame) -> DataFrame:
    return df.select(*[name for name in DOCUMENT_COLUMNS if name in df.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled corpus, excluding the holdout set, and drop the documents it flags."""
    labels = read_corpus(spark, sf_dir, "labels").where(~is_held_out())
    model = train_toxicity_model(read_corpus(spark, sf_dir, "documents"), labels)
    return _select_document_columns(
        score_toxicity(docs, model).where(col("score") < TOXICITY_THRESHOLD)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id per cluster. Documents with no words are always kept."""
    return JaccardJoin(
        _select_document_columns(docs), shingle_words=5, threshold=0.8
    ).without_duplicates()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return _select_document_columns(
        find_benchmark_overlap(docs, read_corpus(spark, sf_dir, "benchmark")).where(
            "NOT contaminated"
        )
    )


def redact_secrets(
    spark: SparkSession, docs: DataFrame, sf_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Replace secrets with a placeholder and recompute `n_chars` for redacted documents. No rows are dropped."""
    ledger = BlobLedger(
        spark, resolve_output_folder(spark, ledger_dir, "secret-ledger")
    )
    redacted = redact(ledger.scan(_select_document_columns(docs), keep_text=True))
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn(
            "n_chars",
            when(size("secrets") > 0, length("text")).otherwise(col("n_chars")),
        )
    return _select_document_columns(redacted)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk: its token ids, their checksum, and its position in a 1024-token sequence."""
    return pack_chunks(tokenize_and_chunk(docs)).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each stage's output is written to shared storage as Parquet for the next one."""
    scratch = ScratchDirectory(spark, "corpus-pipeline")
    docs = read_corpus(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = scratch.store(stage(spark, docs, sf_dir))
        if stage_index:
            scratch.discard(previous_docs)
    return docs
