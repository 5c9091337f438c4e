"""Incremental secret scanning that skips content already scanned with the same rule.

Each file version is content-addressed by its SHA-256. A ledger records every scanned (blob, rule version) pair
and its findings. A run scans only the pairs missing from the ledger, then joins the ledger's findings back to
every path and version that contains the blob.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    element_at,
    flatten,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from viewtrail.llm.batches import with_arrow_columns
from viewtrail.llm.corpus import (
    content_hash,
    join_aggregate,
    unused_column_names,
    text_or_empty,
)
from viewtrail.llm.scratch import ScratchDirectory
from viewtrail.operators.joins import measure
from viewtrail.storage import make_folder


@dataclass(frozen=True)
class Rule:
    """Detects leftmost non-overlapping `pattern` matches whose capture `group` has at least `min_length` characters.

    The pattern must be valid in both Python and RE2, which is used to prefilter the texts.
    A finding spans only the captured secret, as needed for redaction, or the entire match if `whole_match` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """A fingerprint of the rule's fields, so that editing a rule triggers a rescan."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> list[tuple[int, int]]:
        matches = re.finditer(self.pattern, text, re.ASCII)
        valid_matches = (
            match
            for match in matches
            if match.end(self.group) - match.start(self.group) >= self.min_length
        )
        return [
            match.span(0 if self.whole_match else self.group) for match in valid_matches
        ]


# Assignments to credential-like names, access key ids and long hexadecimal keys.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# The base rules, plus rules for credentials with a published format.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]{0,20}PRIVATE KEY-----",
    ),
    Rule(
        "web_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"
    ),
    Rule(
        "service_token",
        r"\b(?:gh[opsur]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,})",
    ),
    Rule("url_password", r"://[^\s:/@]+:([^\s/@]+)@", 1, 4),
)
_FINDINGS_SCHEMA = "findings array<struct<rule_version:string,start:int,end:int>>"
LEDGER_SCHEMA = f"blob binary, rule_versions array<string>, {_FINDINGS_SCHEMA}"


class BlobLedger:
    """An append-only Parquet table with one row per blob scan, recording the rule versions run and their findings.

    It stores only offsets, never secret values. Duplicate entries from retried or concurrent runs are harmless.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Sequence[Rule] = DEFAULT_RULES
    ) -> None:
        if not rules:
            raise ValueError("A secret scan needs at least one rule")
        self._spark = spark
        self._path = path
        self._rules = tuple(dict.fromkeys(rules))
        self._versions = lit([rule.version for rule in self._rules])
        make_folder(spark, path)

    def entries(self) -> DataFrame:
        return self._spark.read.schema(LEDGER_SCHEMA).parquet(self._path)

    def scan(self, file_versions: DataFrame, keep_text: bool = False) -> DataFrame:
        """Update the ledger for each row's `text` and return the rows with a `secrets` column.

        `secrets` lists (kind, start, end) in code points, end exclusive, sorted by start and then by rule order.
        It replaces any existing column of that name. Other columns identify the path and version and may be null.
        Unless `keep_text` is set, `text` is dropped to avoid shuffling it. Null text is treated as empty and has no
        secrets. Texts are scanned in full, duplicate rows share one scan, and empty input gives empty output.
        """
        (blob_col,) = unused_column_names(file_versions, "blob")
        hashed = file_versions.drop("secrets").withColumn(blob_col, content_hash())
        self._record(
            hashed.select(col(blob_col).alias("blob"), text_or_empty().alias("text"))
        )
        findings = self._findings().withColumnRenamed("blob", blob_col)
        joined = join_aggregate(
            hashed if keep_text else hashed.drop("text"), findings, [blob_col], "left"
        )
        return joined.withColumn("secrets", coalesce("secrets", array())).drop(blob_col)

    def _record(self, blobs: DataFrame) -> None:
        """Scan each distinct blob with the rule versions not yet run on it, and append the results to the ledger."""
        scratch = ScratchDirectory(self._spark, "unseen-blobs")
        seen = (
            self.entries()
            .groupBy("blob")
            .agg(flatten(collect_set("rule_versions")).alias("seen"))
        )
        unseen = scratch.store(
            blobs.select("blob")
            .distinct()
            .join(seen, "blob", "left")
            .select(
                "blob",
                array_except(self._versions, coalesce("seen", array())).alias(
                    "rule_versions"
                ),
            )
            .where(size("rule_versions") > 0)
        )
        if not unseen.isEmpty():
            candidates = (
                blobs
                if self.entries().isEmpty()
                else _prefilter_unseen_blobs(blobs, unseen)
            )
            # Deduplicate before the shuffle so that a common file does not become a hot key.
            pending = candidates.dropDuplicates(["blob"]).join(unseen, "blob")
            rules = self._rules
            scanned = with_arrow_columns(
                pending,
                lambda batch: [_run_rules(rules, batch)],
                _FINDINGS_SCHEMA,
                text=pending.text,
                due=pending.rule_versions,
            )
            scanned.select("blob", "rule_versions", "findings").write.mode(
                "append"
            ).parquet(self._path)
        scratch.discard(unseen)

    def _findings(self) -> DataFrame:
        """Return (blob, secrets) for each blob with findings under the current rules."""
        findings = (
            self.entries()
            .select("blob", inline("findings"))
            .withColumn(
                "rule", array_position(self._versions, col("rule_version")).cast("int")
            )
            .where(col("rule") > 0)
        )
        kinds = lit([rule.kind for rule in self._rules])

        def to_secret(finding: Column) -> Column:
            kind = element_at(kinds, finding["rule"])
            return struct(
                kind.alias("kind"),
                finding["start"].alias("start"),
                finding["end"].alias("end"),
            )

        sorted_findings = sort_array(collect_set(struct("start", "rule", "end")))
        return findings.groupBy("blob").agg(
            transform(sorted_findings, to_secret).alias("secrets")
        )


def _prefilter_unseen_blobs(blobs: DataFrame, unseen: DataFrame) -> DataFrame:
    """Filter to unseen blobs if their hashes are small enough to broadcast, as in most incremental runs.

    This avoids shuffling text that has already been scanned.
    """
    unseen_hashes = measure(unseen.select("blob"))
    return (
        blobs.join(broadcast(unseen_hashes.frame), "blob", "left_semi")
        if unseen_hashes.fits_broadcast
        else blobs
    )


def _run_rules(
    rules: Sequence[Rule], batch: pa.RecordBatch
) -> list[list[tuple[str, int, int]]]:
    findings: list[list[tuple[str, int, int]]] = [[] for _ in range(len(batch))]
    for rule in rules:
        version = rule.version
        for row in np.flatnonzero(
            pc.match_substring_regex(batch["text"], rule.pattern)
        ).tolist():
            if version in batch["due"][row].as_py():
                findings[row].extend(
                    (version, *span) for span in rule.spans(batch["text"][row].as_py())
                )
    return findings


def redact(scanned: DataFrame, placeholder: str = "<SECRET>") -> DataFrame:
    """Replace the `secrets` in each `text` with `placeholder`, merging overlapping spans. Other texts are unchanged."""

    def redact_text(text: str, secrets: list[dict]) -> str:
        parts, pos = [], 0
        for secret in secrets:
            if secret["start"] >= pos:
                parts += [text[pos : secret["start"]], placeholder]
            pos = max(pos, secret["end"])
        return "".join([*parts, text[pos:]])

    def redact_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        has_secrets = pc.greater(pc.list_value_length(batch["secrets"]), 0)
        redacted = [redact_text(**row) for row in batch.filter(has_secrets).to_pylist()]
        return [
            pc.replace_with_mask(
                batch["text"], has_secrets, pa.array(redacted, batch["text"].type)
            )
        ]

    return with_arrow_columns(
        scanned, redact_batch, "text string", text=col("text"), secrets=col("secrets")
    )
