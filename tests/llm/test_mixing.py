import math
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from lullwatch.llm import queries
from lullwatch.llm.mixing import choose_seeds, resample_sources, source_rates
from lullwatch.operators import joins
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    read_column_by_key,
    with_colliding_columns,
    write_corpus,
)


def reference_capped_targets(sizes):
    """Allocate targets by weight, cap each at 3x its source size, and redistribute the excess."""
    weights, targets = (
        dict(
            zip(
                sorted(sizes, key=lambda source: (source is None, source)),
                cycle([5, 2, 1]),
            )
        ),
        {},
    )
    while True:
        remaining = sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = {
            source: 3 * sizes[source]
            for source, share in shares.items()
            if share > 3 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets, weights = targets | capped, {
            source: weights[source] for source in weights.keys() - capped.keys()
        }


def test_source_mix_resamples_documents_at_source_rate(spark, corpus_dir):
    texts, sources = (
        read_column_by_key(corpus_dir, "documents", "doc_id", name)
        for name in ("text", "source")
    )
    sizes = {
        doc_id: len((text or "").encode().split()) for doc_id, text in texts.items()
    }
    totals = Counter()
    for doc_id, size in sizes.items():
        totals[sources[doc_id]] += size
    targets = reference_capped_targets(totals)
    rows = collect_sorted_rows(queries.source_mix(spark, corpus_dir))
    assert [row[0] for row in rows] == sorted(texts)
    for doc_id, size, source_size, target, sampled_size, copies in rows:
        assert (size, source_size, sampled_size) == (
            sizes[doc_id],
            totals[sources[doc_id]],
            copies * size,
        )
        assert target == pytest.approx(targets[sources[doc_id]])
        assert (
            math.floor(target / source_size)
            <= copies
            <= math.ceil(target / source_size)
            <= 3
        )


def test_source_rates_cascade_caps_and_are_zero_for_unweighted_or_empty_sources(spark):
    docs = spark.createDataFrame(
        [("a", 10), ("b", 100), (None, 880), ("d", 10), ("e", 0)],
        "source string, size long",
    )
    weights = spark.createDataFrame(
        [(s, 1.0) for s in ("a", "b", None, "e", "absent")],
        "source string, weight double",
    )
    assert collect_sorted_rows(
        source_rates(docs, F.col("size"), weights), "source", "target", "rate"
    ) == [
        (None, 670.0, 670 / 880),
        ("a", 30.0, 3.0),
        ("b", 300.0, 3.0),
        ("d", 0.0, 0.0),
        ("e", 0.0, 0.0),
    ]


def test_resampling_approximates_rates_regardless_of_join_strategy(
    spark, configure, monkeypatch
):
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'hot', NULL) AS source"
    )
    rates = spark.createDataFrame(
        [("hot", 0.3), (None, 2.6)], "source string, rate double"
    )
    resampled_rows = collect_sorted_rows(
        resample_sources(docs, rates, copy_column="copy")
    )
    counts = Counter((source, copy) for _, source, copy in resampled_rows)
    assert counts == pytest.approx(
        {("hot", 0): 6000, (None, 0): 20_000, (None, 1): 20_000, (None, 2): 12_000},
        abs=250,
    )
    assert resampled_rows != collect_sorted_rows(
        resample_sources(docs, rates, seed=1, copy_column="copy")
    )

    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 1000)
    salted_df = resample_sources(
        with_colliding_columns(docs.repartition(5)), rates, copy_column="copy"
    )
    assert collect_sorted_rows(salted_df, "doc_id", "source", "copy") == resampled_rows
    assert_colliding_columns_preserved(salted_df.limit(5))


def test_resampling_upsamples_each_duplicate_row(spark):
    docs = spark.createDataFrame(
        [(1, "a"), (1, "a"), (None, "a"), (2, "unlisted")], "doc_id long, source string"
    )
    resampled_df = resample_sources(
        docs, spark.createDataFrame([("a", 2.0)], "source string, rate double")
    )
    assert collect_sorted_rows(resampled_df) == [(None, "a")] * 2 + [(1, "a")] * 4


def test_choose_seeds_minimizes_target_error_per_source(spark):
    docs = spark.range(60).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'a', NULL) AS source", "id * id AS size"
    )
    rates = source_rates(
        docs,
        F.col("size"),
        spark.createDataFrame([("a", 1.0), (None, 1.0)], ["source", "weight"]),
    )
    targets = dict(collect_sorted_rows(rates, "source", "target"))

    def compute_target_errors(df):
        return {
            source: abs(sampled_size - targets[source])
            for source, sampled_size in collect_sorted_rows(
                df.groupBy("source").sum("size")
            )
        }

    errors_by_seed = [
        compute_target_errors(resample_sources(docs, rates, seed)) for seed in range(4)
    ]
    chosen_errors = compute_target_errors(
        resample_sources(docs, choose_seeds(docs, F.col("size"), rates, range(4)))
    )
    assert chosen_errors == {
        source: min(errors[source] for errors in errors_by_seed) for source in targets
    }


def test_source_mix_approximates_targets_for_small_sources(spark, data_root):
    sources = read_column_by_key(data_root / "sf0.01", "documents", "doc_id", "source")
    sampled_sizes = Counter()
    targets = {}
    for doc_id, target, word_count in collect_sorted_rows(
        queries.source_mix(spark, data_root / "sf0.01"), "doc_id", "target", "taken"
    ):
        sampled_sizes[sources[doc_id]] += word_count
        targets[sources[doc_id]] = target
    assert sampled_sizes == pytest.approx(targets, rel=0.06)


def test_source_mix_reports_duplicate_and_null_id_rows_separately(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path,
        documents=[(doc_id, "two words", "en", "a", 9) for doc_id in (1, 1, None)],
    )
    assert collect_sorted_rows(
        queries.source_mix(spark, data_dir), "doc_id", "taken"
    ) == [(None, 2), (1, 2), (1, 2)]
