import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lullwatch.llm import queries
from lullwatch.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    read_column_by_key,
    with_colliding_columns,
)


@pytest.mark.parametrize("size", [1, 2, 3, 5, 10, 17, 100, 101, 4097])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = FeistelPermutation(size, seed=size)
    permuted_df = spark.range(size).withColumn("to", permutation.apply(F.col("id")))
    ids, positions, restored_ids = zip(
        *collect_sorted_rows(permuted_df, "id", "to", permutation.invert(F.col("to")))
    )
    assert ids == restored_ids == tuple(sorted(positions))


def test_permutation_supports_a_trillion_rows(spark):
    permutation = FeistelPermutation(10**12 + 1)
    permuted_df = spark.range(10**12 - 99, 10**12 + 1).withColumn(
        "to", permutation.apply(F.col("id"))
    )
    assert (
        permuted_df.filter(
            (F.col("to") <= 10**12) & (permutation.invert(F.col("to")) == F.col("id"))
        ).count()
        == 100
    )


def test_shuffled_shards_fills_each_slot_once_without_python_udfs(spark, corpus_dir):
    texts = read_column_by_key(corpus_dir, "documents", "doc_id", "text")
    result = queries.shuffled_shards(spark, corpus_dir)
    payloads = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    assert collect_sorted_rows(result, "slot", "shard") == [
        divmod(position, 24) for position in range(len(texts))
    ]
    assert collect_sorted_rows(result.drop("shard", "slot")) == [
        (doc_id, len(data) + 8, zlib.crc32(data), "rows", None)
        for doc_id, data in sorted(payloads.items())
    ]
    assert not re.search(
        "Python|Arrow|SinglePartition",
        result._jdf.queryExecution().executedPlan().toString(),
    )


def test_order_is_well_shuffled_and_depends_only_on_keys_and_seed(spark):
    df = spark.range(5000).toDF("doc_id")
    baseline = collect_sorted_rows(assign_shards(df, 7))
    assert (
        baseline
        == collect_sorted_rows(assign_shards(df.repartition(5), 7))
        != collect_sorted_rows(assign_shards(df, 7, seed=1))
    )
    doc_ids, shards, slots = np.array(baseline).T
    assert (
        abs(np.corrcoef(doc_ids, slots)[0, 1]) < 0.05
        and np.mean(shards[1:] == shards[:-1]) < 0.17
    )


def test_null_and_duplicate_keys_get_distinct_slots(spark):
    df = spark.createDataFrame(
        [(None, 9), (None, 9), (1, 9), (1, 9), (2, 9)], "doc_id long, shard int"
    )
    sharded_df = assign_shards(with_colliding_columns(df), 2)
    assert collect_sorted_rows(sharded_df, "shard", "slot") == [
        (0, 0),
        (0, 1),
        (0, 2),
        (1, 0),
        (1, 1),
    ]
    assert_colliding_columns_preserved(sharded_df)


def test_write_shards_preserves_slot_order_across_files(spark, tmp_path, configure):
    configure("spark.sql.adaptive.enabled", "false")
    write_shards(
        assign_shards(spark.range(301).toDF("doc_id"), 2), f"{tmp_path}/shards"
    )
    files = sorted(tmp_path.glob("shards/shard=0/*.parquet"))
    assert len(files) > 1
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(151))
