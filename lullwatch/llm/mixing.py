"""Mix sources to target weights by upsampling or downsampling their documents.

Each source's sampling rate is its target size divided by its total size. A document is emitted
``floor(rate)`` times, plus once more if its hash is below the fractional part of the rate. Texts are
not shuffled unless there are too many sources to broadcast.

Independent sampling can leave a source with few or highly skewed documents far from its target.
``choose_seeds`` therefore evaluates several seeds using only the sizes and keeps the best per source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lullwatch.llm.frames import (
    quoted_columns,
    add_row_numbers,
    unused_column_name,
    text_or_empty,
    unit_hash,
)
from lullwatch.operators.joins import lookup_join
from lullwatch.session import cut_and_measure, materialize


def word_count(col_name: str = "text") -> Column:
    """Count the words delimited by ASCII whitespace. Null counts as 0."""
    return F.regexp_count(text_or_empty(col_name), F.lit(r"[^\x20\x09-\x0D]+")).cast(
        "long"
    )


def cyclic_source_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern`` in code point order, nulls last."""
    sources = materialize(docs.select("source").distinct())
    numbered, _ = add_row_numbers(
        sources, [F.col("source").isNull(), "source"], "place"
    )
    weights = F.lit([float(weight) for weight in pattern])
    return numbered.select(
        "source",
        F.get(weights, (F.col("place") % len(pattern)).cast("int")).alias("weight"),
    )


def source_rates(
    docs: DataFrame,
    doc_size: Column,
    weights: DataFrame,
    budget: float = 1.0,
    max_rate: float = 3.0,
) -> DataFrame:
    """Return ``source``, ``source_size``, ``target`` and ``rate`` for each source in ``docs``, including null.

    A total of ``budget`` times the sum of ``doc_size`` is allocated in proportion to ``weights``. Each target
    is capped at ``max_rate`` times its source's size, and the excess is redistributed to the other sources.
    A source with no positive weight or no size is allocated nothing. Multiple weights for a source are summed.
    """
    if budget < 0 or max_rate <= 0:
        raise ValueError("budget must not be negative, and max_rate must be positive")
    sizes_and_weights = docs.select("source", doc_size.alias("size")).unionByName(
        weights.select("source", "weight"), True
    )
    sources, metrics = cut_and_measure(
        sizes_and_weights.groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            F.greatest(F.sum("weight"), F.lit(0.0)).alias("weight"),
        )
        .filter(F.col("source_size").isNotNull()),
        size=F.sum("source_size"),
    )
    cap = F.col("source_size") * float(max_rate)
    level = _solve_water_filling(sources, cap, budget * (metrics["size"] or 0))
    is_capped = F.col("weight") * level >= cap
    target = F.when(is_capped, cap).otherwise(F.col("weight") * level)
    rate = (
        F.when(cap == 0, 0.0)
        .when(is_capped, float(max_rate))
        .otherwise(target / F.col("source_size"))
    )
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def choose_seeds(
    docs: DataFrame,
    doc_size: Column,
    rates: DataFrame,
    seeds: Sequence[int] = range(32),
) -> DataFrame:
    """Add to ``rates`` the ``seed`` from ``seeds`` that brings each source's sampled size closest to its target.

    The error is roughly inversely proportional to the number of seeds, and ties go to the smallest seed.
    The trade-off is that a document that dominates its source has its copy count rounded rather than sampled.
    """
    if not seeds:
        raise ValueError("there must be at least one seed")
    rates = rates.drop("seed")
    sizes_with_rates = with_rates(
        docs.select("doc_id", "source", doc_size.alias("size")), rates, "plan"
    )
    trials = sizes_with_rates.select(
        "doc_id",
        "source",
        "size",
        "plan.*",
        F.explode(F.lit(list(seeds))).alias("seed"),
    )
    sampled_size = F.sum(
        F.col("size") * _num_copies(F.col("rate"), F.col("seed"))
    ).alias("taken")
    best_seed = F.min(F.struct(F.abs(F.col("taken") - F.col("target")), "seed"))[
        "seed"
    ].alias("seed")
    return materialize(
        trials.groupBy(*rates.columns, "seed")
        .agg(sampled_size)
        .groupBy(*rates.columns)
        .agg(best_seed)
    )


def with_rates(docs: DataFrame, rates: DataFrame, output_col: str) -> DataFrame:
    """Add the struct ``output_col`` with the ``rates`` row for each document's source, or null if unmatched."""
    join_key = unused_column_name(docs, "source")
    temp_cols = [unused_column_name(docs, column) for column in rates.columns[1:]]
    # Use a null-safe join key, since a plain equi-join would never match the null source.
    source_key = F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    )
    rate_lookup = rates.select(source_key, *rates.columns[1:]).toDF(
        join_key, *temp_cols
    )
    rate_struct = F.struct(
        *(
            F.col(temp_col).alias(field)
            for temp_col, field in zip(temp_cols, rates.columns[1:])
        )
    )
    return (
        lookup_join(
            docs.withColumn(join_key, source_key), rate_lookup, [join_key], "left"
        )
        .withColumn(output_col, rate_struct)
        .drop(join_key, *temp_cols)
    )


def resample_sources(
    docs: DataFrame, rates: DataFrame, seed: int = 0, copy_column: str | None = None
) -> DataFrame:
    """Emit each row of ``docs`` unchanged, zero or more times according to its source's ``rate`` and its hash.

    Sampling is deterministic for a given ``doc_id`` and ``seed``, so it is consistent across reruns, task
    retries and duplicate rows. If ``rates`` comes from ``choose_seeds``, its seeds override ``seed``.
    ``copy_column`` names a column to add or replace with each row's zero-based copy index.
    """
    plan_col = unused_column_name(docs, "plan")
    copy_idx_col = unused_column_name(docs, "copy")
    num_copies = _num_copies(
        F.col(plan_col)["rate"],
        F.col(plan_col)["seed"] if "seed" in rates.columns else F.lit(seed),
    )
    copy_indices = F.when(
        num_copies > 0, F.sequence(F.lit(0), num_copies.cast("int") - 1)
    )
    resampled = with_rates(docs, rates, plan_col).select(
        *quoted_columns(docs), F.explode(copy_indices).alias(copy_idx_col)
    )
    return (
        resampled.withColumn(copy_column, F.col(copy_idx_col))
        if copy_column
        else resampled
    ).drop(copy_idx_col)


def _num_copies(rate: Column, seed: Column) -> Column:
    return F.floor(rate) + (
        unit_hash("doc_id", F.lit("mix"), seed) < rate - F.floor(rate)
    ).cast("long")


def _solve_water_filling(sources: DataFrame, cap: Column, total: float) -> float:
    """Find the target size per unit of weight at which the targets, each limited to ``cap``, sum to ``total``."""
    level = 0.0
    while True:
        is_capped = F.col("weight") * level >= cap
        capped_size, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, F.col("weight")))
        ).first()
        next_level = (
            (total - (capped_size or 0)) / uncapped_weight if uncapped_weight else level
        )
        if next_level <= level:
            return level
        level = next_level
