import numpy as np
import pytest
from pyspark.sql.functions import col, length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import create_documents_df, make_edge_case_rows
from tests.llm.test_toxicity import INSULTS, generate_sentences
from viewtrail.llm.corpus import DOCUMENT_COLUMNS
from viewtrail.llm.tokenization import TOKEN_DTYPE, vocabulary_path

# These documents, including the password in one of them, are synthetic test data.
CLEAN_DOCS = [(n, generate_sentences(n, 3 + n % 20)) for n in range(150)]
TOXIC_DOCS = [(n, generate_sentences(n, 3, INSULTS[n % 3])) for n in range(200, 260)]
DUPLICATE_DOCS = [(300, CLEAN_DOCS[19][1]), (301, f"{CLEAN_DOCS[19][1]} kalomi")]
CONTAMINATED_DOC = (400, f"{generate_sentences(400, 2)}. {generate_sentences(401, 2)}")
SECRET_DOC = (500, f"{generate_sentences(500, 2)} password=madeUp12345 kalomi")


def write_tables(spark, folder, rows):
    metadata_columns = {
        "lang": lit(None).cast("string"),
        "source": lit("web"),
        "n_chars": length("text").cast("bigint"),
    }
    label_rows = [
        (doc_id, int(group is TOXIC_DOCS))
        for group in (CLEAN_DOCS, TOXIC_DOCS)
        for doc_id, _ in group
    ]
    create_documents_df(spark, rows, clashing=True).withColumns(
        metadata_columns
    ).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(label_rows, "doc_id bigint, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    spark.createDataFrame(
        [(1, generate_sentences(401, 2))], "item_id bigint, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [
            *CLEAN_DOCS,
            *TOXIC_DOCS,
            *DUPLICATE_DOCS,
            CONTAMINATED_DOC,
            SECRET_DOC,
            *make_edge_case_rows()[:-1],
        ],
    )


def test_applies_all_stages_and_preserves_clean_documents(spark, folder):
    token_ids_by_doc = {}
    for chunk in corpus_pipeline.run(spark, folder).orderBy("start").collect():
        token_ids_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, TOKEN_DTYPE).tolist()
        )
    decode = Tokenizer.from_file(vocabulary_path()).decode
    expected = {
        doc_id: text or ""
        for doc_id, text in [
            *CLEAN_DOCS,
            *make_edge_case_rows()[:-1],
            (500, SECRET_DOC[1].replace("madeUp12345", "<SECRET>")),
        ]
    }
    assert {
        doc_id: decode(token_ids[:-1]) for doc_id, token_ids in token_ids_by_doc.items()
    } == expected


def test_redaction_preserves_schema_and_recomputes_n_chars(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    redacted = corpus_pipeline.redact_secrets(spark, docs, folder)
    assert redacted.dtypes == docs.select(*DOCUMENT_COLUMNS).dtypes
    assert (
        redacted.where(col("n_chars").eqNullSafe(length("text"))).count()
        == docs.count()
    )


def test_empty_corpus_returns_no_chunks(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).count() == 0
