import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.llm.support import (
    collect_row_counts,
    create_documents_df,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
)
from viewtrail.llm.sharding import assign_shards, write_shards


def group_by_shard(sharded_df):
    shards = defaultdict(list)
    for row in sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def test_shard_sizes_are_balanced_despite_duplicate_texts(spark):
    docs = create_documents_df(
        spark,
        (
            (n, generate_text(n if n % 3 else 0, 1 + n % 9 if n % 3 else 5))
            for n in range(6000)
        ),
    )
    sharded_df = assign_shards(docs, 16)
    assert (
        not re.search("Python|Arrow|SinglePartition", get_executed_plan(sharded_df))
        and get_executed_plan(sharded_df).count("Exchange") == 1
    )
    sizes = [
        sum(len(row.text.encode()) + 1 for row in rows)
        for rows in group_by_shard(sharded_df).values()
    ]
    assert len(sizes) == 16 and max(sizes) - min(sizes) <= 2 * 9 * 8
    assignment_columns = ("doc_id", "shard", "slot")
    assert collect_row_counts(sharded_df, *assignment_columns) == collect_row_counts(
        assign_shards(docs.repartition(5), 16), *assignment_columns
    )


def test_shards_are_range_partitioned_by_custom_key(spark, tmp_path):
    df = spark.range(-500, 500).toDF("doc_id")
    write_shards(
        assign_shards(df, 4, key=F.pow("doc_id", 7), size=lit(1), tolerance=0),
        str(tmp_path / "out"),
    )
    shards = group_by_shard(spark.read.parquet(str(tmp_path / "out")))
    assert [[row.doc_id for row in shards[n]] for n in range(4)] == [
        list(range(start, start + 250)) for start in range(-500, 500, 250)
    ]


def test_assigns_shard_to_every_edge_case_row(spark):
    rows = [
        row
        for shard in group_by_shard(
            assign_shards(
                create_documents_df(spark, make_edge_case_rows(), clashing=True), 16
            )
        ).values()
        for row in shard
    ]
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        make_edge_case_rows()
    )
    assert all(
        0 <= row.shard < 16 and row["_key"] == row["_cell"] == "own" for row in rows
    )
    assert assign_shards(create_documents_df(spark, []), 16).count() == 0
