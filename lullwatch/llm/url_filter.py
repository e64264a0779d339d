"""Classify URLs with allow/block rules, falling back to character n-gram models when no rule matches.

One variable-order Markov model is trained on accepted URLs and another on rejected URLs. A URL's
score is the per-symbol log-likelihood ratio, which is calibrated to a probability by Platt scaling
on held-out URLs. Symbols are UTF-8 bytes, with ASCII letters lowercased.

Every observed n-gram contributes to the score. The most frequent are kept in memory and serialized
with the tasks. The rest are stored in a DataFrame and joined to the URLs' n-grams.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lullwatch.llm.arrays import (
    expand_indices,
    flatten_bytes,
    iter_chunk_slices,
    find_runs,
)
from lullwatch.llm.frames import unused_column_name, text_or_empty, unit_hash, utf8
from lullwatch.llm.optimize import minimize, sigmoid
from lullwatch.operators.joins import join_salted, salted_join_by_weight
from lullwatch.session import materialize_and_clean_shuffles, materialize

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# N-grams are packed into integers at 9 bits per symbol, with the last symbol in the lowest bits.
# Byte values are offset by 1 so that the length is unambiguous.
_SYMBOL_BITS = 9
_END, _START = 257, 258
_MAX_ORDER = 7
_CHUNK_BYTES = 1 << 19
_HOLDOUT_FRACTION = 0.2


class Rule(NamedTuple):
    """A rule that matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class MarkovModel:
    """Witten-Bell interpolation: ``P(symbol | context) = share(gram) + escape(context) * P(symbol | shorter context)``.

    Only observed contexts contribute, so the order varies. The arrays hold the most frequent ``grams``
    and form a valid distribution on their own. Any remaining n-grams are stored in ``rare``, with one row
    per ``context``: a ``shares`` map keyed by n-gram, and the ``mass`` to subtract from its escape probability.
    """

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray
    rare: DataFrame | None = None

    def log_probabilities(
        self, ngrams: np.ndarray, order: int, rare_terms: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the log-probability of each n-gram's last symbol given the preceding ``order - 1`` symbols.

        ``rare_terms`` holds the share and mass looked up in ``rare`` for each n-gram and suffix length.
        """
        probs = np.full(len(ngrams), 1 / _END)
        for length in range(1, order + 1):
            suffixes = ngrams & ((1 << _SYMBOL_BITS * length) - 1)
            rare_share, rare_mass = (
                (0.0, 0.0) if rare_terms is None else rare_terms[:, length - 1].T
            )
            escape = (
                _lookup_values(
                    self.contexts, self.escapes, suffixes >> _SYMBOL_BITS, 1.0
                )
                - rare_mass
            )
            probs = (
                _lookup_values(self.grams, self.shares, suffixes, 0.0)
                + rare_share
                + escape * probs
            )
        return np.log(probs)

    def with_log_probability(
        self, ngrams: DataFrame, order: int, output_col: str
    ) -> DataFrame:
        """Add the log-probability under the full model as ``output_col``. Rows must be unique by ``gram``."""
        in_memory_model = replace(self, rare=None)

        @F.arrow_udf("double")
        def log_probability(ngram: pa.Array, terms: pa.Array) -> pa.Array:
            rare_terms = terms.flatten().to_numpy().reshape(-1, order, 2)
            return pa.array(
                in_memory_model.log_probabilities(ngram.to_numpy(), order, rare_terms)
            )

        if self.rare is None:
            return ngrams.withColumn(
                output_col, log_probability("gram", F.lit([0.0] * 2 * order))
            )
        suffixes = ngrams.select(
            "*", F.posexplode(_ngram_suffixes(order)).alias("place", "ending")
        )
        suffixes = suffixes.withColumn("context", F.shiftright("ending", _SYMBOL_BITS))
        grouped = join_salted(suffixes, self.rare, ["context"], "left").groupBy(
            *ngrams.columns
        )
        term_cols = F.try_element_at("shares", "ending"), F.col("mass")
        terms = [
            F.zeroifnull(F.max(F.when(F.col("place") == pos, col)))
            for pos in range(order)
            for col in term_cols
        ]
        return grouped.agg(log_probability("gram", F.array(*terms)).alias(output_col))


@dataclass(frozen=True)
class UrlModel:
    accepted: MarkovModel
    rejected: MarkovModel
    order: int
    slope: float = 0.0
    intercept: float = 0.0

    @property
    def in_memory(self) -> bool:
        return self.accepted.rare is None and self.rejected.rare is None

    def with_score(self, df: DataFrame, url_col: str = "url") -> DataFrame:
        """Add or replace ``score``, the URL's rejected-to-accepted log-likelihood ratio in nats per symbol."""
        if self.in_memory:
            return df.withColumn("score", self.score(url_col))
        urls = df.groupBy(utf8(url_col).alias("url")).agg(F.count("*").alias("copies"))
        urls = materialize(urls.withColumn("url_id", F.monotonically_increasing_id()))
        ngram_counts = _partial_ngram_counts(urls.select("url_id", "url"), self.order)
        ngrams = materialize(
            ngram_counts.groupBy("gram").agg(F.count("*").alias("urls"))
        )
        for label, model in (("accepted", self.accepted), ("rejected", self.rejected)):
            ngrams = materialize_and_clean_shuffles(
                model.with_log_probability(ngrams, self.order, label)
            )
        log_ratios = ngrams.select(
            "gram", "urls", (F.col("rejected") - F.col("accepted")).alias("ratio")
        )

        # Decimal sums are order-independent, which keeps scores deterministic across runs.
        total = F.sum(
            (F.col("ratio") * F.col("count_all")).cast("decimal(28, 16)")
        ).cast("double")
        scores = salted_join_by_weight(
            ngram_counts, log_ratios, ["gram"], "urls"
        ).groupBy("url_id")
        scores = scores.agg((total / F.sum("count_all")).alias("score")).join(
            urls, "url_id"
        )
        join_key, count_col, score_col = (
            unused_column_name(df, base_name)
            for base_name in ("url", "copies", "score")
        )
        scores = materialize_and_clean_shuffles(
            scores.select("url", "copies", "score")
        ).toDF(join_key, count_col, score_col)
        scored = salted_join_by_weight(
            df.withColumn(join_key, utf8(url_col)), scores, [join_key], count_col
        )
        return scored.withColumn("score", F.col(score_col)).drop(
            join_key, count_col, score_col
        )

    def score(self, url_col: str = "url") -> Column:
        """Return the same score as ``with_score`` as a column expression. Requires an ``in_memory`` model."""
        if not self.in_memory:
            raise ValueError(
                "this model keeps its rare grams in a table, so use with_score"
            )

        @F.arrow_udf("double")
        def log_ratio(urls: pa.Array) -> pa.Array:
            scores = np.zeros(len(urls))
            for chunk in iter_chunk_slices(urls, _CHUNK_BYTES):
                url_idx, ngrams = _extract_ngrams(urls[chunk], self.order)
                ngrams, inverse_idx = np.unique(ngrams, return_inverse=True)
                rejected, accepted = (
                    m.log_probabilities(ngrams, self.order)
                    for m in (self.rejected, self.accepted)
                )
                scores[chunk] = np.bincount(
                    url_idx, (rejected - accepted)[inverse_idx]
                ) / np.bincount(url_idx)
            return pa.array(scores)

        return log_ratio(utf8(url_col))


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add or replace ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (null if none match).

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased.
    The path runs from there to ``?`` or ``#``. Both are empty if ``url`` is null or has no ``://``.
    If matching rules have the same length, the one listed first takes precedence.
    """
    host, path = (
        F.regexp_extract(text_or_empty("url"), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    url_parts = {
        "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
    }
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    rule_array = F.lit(
        [[f".{r.host}", r.path, r.host + r.path, r.verdict] for r in sorted_rules]
    ).cast("array<array<string>>")
    matches = F.filter(
        rule_array,
        lambda r: F.concat(F.lit("."), "host").endswith(r[0])
        & F.col("path").startswith(r[1]),
    )
    return pages.withColumns(url_parts).withColumns(
        {"rule": F.get(matches, 0)[2], "verdict": F.get(matches, 0)[3]}
    )


def fit_url_model(
    examples: DataFrame, order: int = 5, max_grams: int = 500_000
) -> UrlModel:
    """Train on the ``url`` of every row in ``examples`` whose ``verdict`` is ``allow`` or ``block``.

    N-grams of up to ``order`` symbols are counted across all examples. Each model keeps its ``max_grams``
    most frequent n-grams in memory and the rest in a DataFrame that persists until the application ends,
    so ``max_grams`` affects performance but not scores.

    If either class has no examples, every URL's probability is the smoothed fraction of rejected examples.
    """
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be between 1 and {_MAX_ORDER}")
    examples = examples.filter(F.col("verdict").isin("allow", "block")).select(
        text_or_empty("url").alias("url"),
        (F.col("verdict") == "block").alias("rejected"),
        (unit_hash("url") < _HOLDOUT_FRACTION).alias("held_out"),
    )
    counts = materialize(_count_ngrams(examples, order))

    def fit_uncalibrated(count_col: str) -> UrlModel:
        counts_by_class = (
            counts.filter(F.col("rejected") == label).withColumnRenamed(count_col, "n")
            for label in (False, True)
        )
        return UrlModel(
            *(
                _fit_markov_model(class_counts, max_grams)
                for class_counts in counts_by_class
            ),
            order,
        )

    # Scores are bounded, so rounding them limits the number of rows collected for calibration.
    scored = fit_uncalibrated("training").with_score(examples.filter("held_out"))
    holdout_counts = (
        scored.groupBy(F.round("score", 2).alias("score"), "rejected").count().toArrow()
    )
    slope, intercept = _calibrate(
        *(column.to_numpy() for column in holdout_counts.columns)
    )
    return replace(fit_uncalibrated("total"), slope=slope, intercept=intercept)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Run ``apply_rules``, then set ``score``, ``block_probability`` and ``verdict`` for every row.

    A URL that matches no rule is blocked if its probability exceeds ``threshold``. Null URLs are scored
    as empty strings. If no ``model`` is given, one is trained on the pages that match a rule.
    """
    labelled_pages = apply_rules(pages, rules)
    model = model or fit_url_model(labelled_pages)
    predicted_verdict = F.when(
        F.col("block_probability") > threshold, "block"
    ).otherwise("allow")
    return (
        model.with_score(labelled_pages)
        .withColumn(
            "block_probability",
            1 / (1 + F.exp(-model.slope * F.col("score") - model.intercept)),
        )
        .withColumn("verdict", F.coalesce("verdict", predicted_verdict))
    )


def _extract_ngrams(urls: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the URL index and the n-gram of length ``order`` ending at each symbol, including the end marker."""
    data, offsets = flatten_bytes(urls)
    lowercased = np.where((data >= ord("A")) & (data <= ord("Z")), data + 32, data)
    symbols = np.insert(lowercased.astype(np.int64) + 1, offsets[1:], _END)
    url_idx, positions = expand_indices(np.diff(offsets) + 1)
    shifted_symbols = (
        np.where(positions >= lag, np.roll(symbols, lag), _START) << _SYMBOL_BITS * lag
        for lag in range(order)
    )
    return url_idx, sum(shifted_symbols)


def _ngram_suffixes(order: int) -> Column:
    """Return an array of the suffixes of ``gram``, with lengths from 1 to ``order``."""
    return F.array(
        *(
            F.col("gram").bitwiseAND((1 << _SYMBOL_BITS * length) - 1)
            for length in range(1, order + 1)
        )
    )


def _partial_ngram_counts(urls: DataFrame, order: int) -> DataFrame:
    """Count each ``gram`` of length ``order`` in the binary ``url`` column, grouped by the other columns.

    ``count_all`` holds partial, per-chunk counts.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["url"], _CHUNK_BYTES):
                url_idx, ngrams = _extract_ngrams(batch["url"][chunk], order)
                occurrences = pa.table(
                    batch[chunk].drop_columns("url").take(url_idx)
                ).append_column("gram", [ngrams])
                counts = occurrences.group_by(
                    occurrences.column_names, use_threads=False
                ).aggregate([([], "count_all")])
                yield from counts.to_batches()

    key_schema = ", ".join(f"{name} {dtype}" for name, dtype in urls.drop("url").dtypes)
    return urls.mapInArrow(count_partition, f"{key_schema}, gram long, count_all long")


def _count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    """Count n-grams of every length up to ``order`` per class, in ``total`` and in the ``training`` split."""
    partial_counts = _partial_ngram_counts(
        examples.withColumn("url", utf8("url")), order
    )
    training_count = F.when(F.col("held_out"), 0).otherwise(F.col("count_all"))
    return (
        partial_counts.withColumn("gram", F.explode(_ngram_suffixes(order)))
        .groupBy("rejected", "gram")
        .agg(F.sum("count_all").alias("total"), F.sum(training_count).alias("training"))
    )


def _fit_markov_model(counts: DataFrame, max_grams: int) -> MarkovModel:
    """Fit a Witten-Bell model from n-gram counts.

    A context has at most one n-gram per symbol, so window partitions stay small even for frequent contexts.
    """
    context = F.shiftright("gram", _SYMBOL_BITS)
    discounted_prob = F.col("n") / F.sum(F.col("n") + 1).over(
        Window.partitionBy(context)
    )
    ngram_probs = counts.filter(F.col("n") > 0).select(
        "gram", "n", discounted_prob.alias("share")
    )
    ranked = ngram_probs.orderBy(F.desc("n"), "gram").limit(max_grams + 1).toArrow()
    ranked, rare = ranked.sort_by([("n", "descending"), ("gram", "ascending")]), None
    if len(ranked) > max_grams:
        cutoff_ngram, cutoff_count = (
            ranked[name][max_grams].as_py() for name in ("gram", "n")
        )
        rare_ngrams = ngram_probs.filter(
            (F.col("n") < cutoff_count)
            | (F.col("n") == cutoff_count) & (F.col("gram") >= cutoff_ngram)
        )
        entries = F.sort_array(F.collect_list(F.struct("gram", "share")))
        mass = F.aggregate(entries, F.lit(0.0), lambda acc, entry: acc + entry["share"])
        by_context = rare_ngrams.groupBy(context.alias("context"))
        rare = materialize_and_clean_shuffles(
            by_context.agg(
                F.map_from_entries(entries).alias("shares"), mass.alias("mass")
            )
        )
    frequent = ranked[:max_grams].sort_by("gram")
    ngrams = frequent["gram"].to_numpy()
    probs = frequent["share"].to_numpy()
    context_starts, _ = find_runs(ngrams >> _SYMBOL_BITS)
    return MarkovModel(
        ngrams,
        probs,
        ngrams[context_starts] >> _SYMBOL_BITS,
        1 - np.add.reduceat(probs, context_starts),
        rare,
    )


def _calibrate(
    scores: np.ndarray, is_rejected: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept. Smoothed targets keep the slope finite for separable classes."""
    num_blocked = counts[is_rejected].sum()
    num_allowed = counts[~is_rejected].sum()
    prior_log_odds = float(np.log((num_blocked + 1) / (num_allowed + 1)))
    if not num_blocked or not num_allowed:
        return 0.0, prior_log_odds
    targets = np.where(
        is_rejected, (num_blocked + 1) / (num_blocked + 2), 1 / (num_allowed + 2)
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = params[0] * scores + params[1]
        errors = counts * (sigmoid(logits) - targets)
        return counts @ (np.logaddexp(0, logits) - targets * logits), np.array(
            [errors @ scores, errors.sum()]
        )

    return tuple(minimize(objective, np.array([0.0, prior_log_odds])).tolist())


def _lookup_values(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    if not len(keys):
        return np.full(len(query_keys), default)
    positions = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[positions] == query_keys, values[positions], default)
