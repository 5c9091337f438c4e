from collections import Counter
from dataclasses import replace

from tests.llm.support import create_documents_df, make_edge_case_rows, generate_text
from viewtrail.llm.secret_scan import BASE_RULES, BlobLedger, Rule, redact

# All credentials in this file are fake test values.
HEX = "0123456789abcdef" * 2
CASES = {
    f'😀 Token = "{HEX}".': [("assign", 11, 43), ("hex", 11, 43)],
    "API_KEY:abcdefgh passwd=short": [("assign", 8, 16)],
    "token:secret:abcdefgh": [],
    "toKen=abcdefgh": [],
    "AKIA12345678901 AKIA123456789012": [("access", 16, 32)],
    f"{HEX[1:]} g{HEX}0": [("hex", 33, 66)],
    "see ftp://ann:made-up@example.org": [("url_password", 14, 21)],
    f"{generate_text(1, 50_000)[:200_000]}\n{HEX}": [("hex", 200_001, 200_033)],
}


def test_findings_propagate_to_all_rows_with_same_text(
    spark, tmp_path, either_strategy
):
    rows = [*enumerate(CASES), *enumerate(CASES), *make_edge_case_rows()]
    ledger = BlobLedger(spark, str(tmp_path / "ledger"))
    scanned_rows = ledger.scan(
        create_documents_df(spark, rows, clashing=True), keep_text=True
    ).collect()
    assert Counter((row.doc_id, row.text) for row in scanned_rows) == Counter(rows)
    assert all(
        row.secrets == CASES.get(row.text, []) and row.blob == "own"
        for row in scanned_rows
    )
    assert ledger.entries().count() == len({text or "" for _, text in rows})


def test_scans_only_new_blobs_and_rule_versions(spark, tmp_path):
    def scan(history, rules):
        ledger = BlobLedger(spark, str(tmp_path / "ledger"), rules)
        scanned_rows = ledger.scan(
            spark.createDataFrame(history, "path string, version int, text string")
        ).collect()
        scan_count = sum(
            len(entry.rule_versions) for entry in ledger.entries().collect()
        )
        return scan_count, {
            (row.path, row.version, secret.kind)
            for row in scanned_rows
            for secret in row.secrets
        }

    history = [("a", 1, HEX), ("a", 2, "pin 1234"), ("b", 1, HEX)]
    base_findings = {("a", 1, "hex"), ("b", 1, "hex")}
    pin_rule = Rule("pin", r"pin (\d+)", 1, 4)
    assert scan(history, BASE_RULES) == scan(history, BASE_RULES) == (6, base_findings)
    history += [("c", 1, "new"), ("d", 1, "pin 1234")]
    assert scan(history, BASE_RULES) == (9, base_findings)
    assert scan(history, (*BASE_RULES, pin_rule)) == (
        12,
        base_findings | {("a", 2, "pin"), ("d", 1, "pin")},
    )
    assert scan(history, (*BASE_RULES, replace(pin_rule, min_length=5))) == (
        15,
        base_findings,
    )


def test_redaction_merges_overlapping_spans_and_preserves_clean_texts(spark, tmp_path):
    docs = create_documents_df(
        spark, enumerate([f'é token = "{HEX}" and {HEX}!', "clean", "", None])
    )
    redacted = redact(
        BlobLedger(spark, str(tmp_path / "ledger")).scan(docs, keep_text=True), "#"
    )
    assert [row.text for row in redacted.orderBy("doc_id").collect()] == [
        'é token = "#" and #!',
        "clean",
        "",
        None,
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        BlobLedger(spark, str(tmp_path / "ledger"))
        .scan(create_documents_df(spark, []))
        .count()
        == 0
    )
