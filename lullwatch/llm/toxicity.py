"""Grade toxicity severity using cumulative-link ordinal regression on sparse word features.

A single weight vector scores each text, and ordered thresholds map the score to a grade:
``P(grade > k) = sigmoid(score - threshold[k])`` (McCullagh, "Regression models for ordinal data",
1980). All grades share the weights, so rare severe grades benefit from examples of milder ones.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lullwatch.llm.arrays import (
    GOLDEN_GAMMA,
    byte_lookup_table,
    find_words,
    flatten_bytes,
    hash_spans,
    mix64,
    lengths_to_offsets,
    iter_chunk_slices,
    find_runs,
)
from lullwatch.llm.frames import unused_column_name, text_or_empty, unit_hash
from lullwatch.llm.optimize import minimize, sigmoid
from lullwatch.session import materialize

FEATURE_BITS = 26
MAX_WEIGHTS = 200_000

_STEM_BYTES = 5
_SEPARATORS = byte_lookup_table((string.whitespace + string.punctuation).encode())
_CHUNK_BYTES = 1 << 18
_MAX_GRADES = 64
# Select a feature only if its association with higher grades exceeds this many standard errors.
_MIN_EVIDENCE = 3.0


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with ``weights`` for up to ``MAX_WEIGHTS`` sorted ``features`` and thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, texts: pa.Array) -> np.ndarray:
        """Return ``P(grade > k)`` for each text and each grade ``k`` except the highest."""
        scores = np.zeros(len(texts))
        for chunk in iter_chunk_slices(texts, _CHUNK_BYTES):
            text_idx, feature_ids, values = text_features(texts[chunk])
            matched_idx, weight_idx = _lookup_features(self.features, feature_ids)
            scores[chunk] = np.bincount(
                text_idx[matched_idx],
                values[matched_idx] * self.weights[weight_idx],
                chunk.stop - chunk.start,
            )
        return sigmoid(scores[:, None] - self.thresholds)


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    grades: int,
    max_rows: int = 30_000,
    max_entries: int = 8_000_000,
    penalty: float = 0.01,
) -> SeverityModel:
    """Fit a model on the ``docs`` that have a ``grade`` in ``labels``, from 0 (non-toxic) to ``grades - 1``.

    Training uses a class-balanced sample of at most ``max_rows`` documents and ``max_entries`` non-zero
    feature values in total. Sample weights restore the original class distribution. Null and
    out-of-range labels are ignored, and a document with multiple labels gets the highest one.
    A grade with no examples is never predicted. With no labels at all, every text gets grade 0.
    """
    if not 2 <= grades <= _MAX_GRADES:
        raise ValueError(f"there must be between 2 and {_MAX_GRADES} grades")
    doc_grades = labels.filter(F.col("grade").between(0, grades - 1)).groupBy("doc_id")
    doc_grades = doc_grades.agg(F.max("grade").cast("int").alias("grade"))
    doc_grades = materialize(
        doc_grades.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    grade_counts = dict(doc_grades.groupBy("grade").count().collect())
    grade_counts = np.array([grade_counts.get(grade, 0) for grade in range(grades)])

    sample, sample_grades = _sample_features(
        docs, doc_grades, grade_counts, max_rows, max_entries
    )
    observed_grades, levels, sample_counts = np.unique(
        sample_grades if len(sample_grades) else [0],
        return_inverse=True,
        return_counts=True,
    )
    features = np.zeros(0, np.int32)
    weights = np.zeros(0)
    thresholds = np.zeros(0)
    if len(observed_grades) > 1:
        features = _select_features(sample, observed_grades, levels)
        matrix = _collect_entries(sample, features)
        weights, thresholds = _fit_ordinal(
            matrix,
            len(features),
            levels,
            grade_counts[sample_grades] / sample_counts[levels],
            penalty,
        )
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    return SeverityModel(
        features,
        weights,
        bounds[np.searchsorted(observed_grades, np.arange(grades - 1), "right")],
    )


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add or replace ``expected_severity``, ``grade`` (the median) and ``toxic_probability`` (``P(grade > 0)``).

    Each row is scored on its full text. Null and empty texts have no features and get the same score.
    """
    temp_col = unused_column_name(docs, "exceedance")
    exceedance = F.col(temp_col)
    scores = {
        "expected_severity": F.aggregate(
            exceedance, F.lit(0.0), lambda acc, prob: acc + prob
        ),
        "grade": F.size(F.filter(exceedance, lambda prob: prob > 0.5)),
        "toxic_probability": exceedance[0],
    }
    return _with_exceedance(docs, model, temp_col).withColumns(scores).drop(temp_col)


def drop_toxic(docs: DataFrame, model: SeverityModel, max_grade: int = 0) -> DataFrame:
    """Filter ``docs`` to rows whose median grade is at most ``max_grade``, leaving the columns unchanged."""
    temp_col = unused_column_name(docs, "exceedance")
    return (
        _with_exceedance(docs, model, temp_col)
        .filter(F.coalesce(F.get(temp_col, max_grade), F.lit(0)) <= 0.5)
        .drop(temp_col)
    )


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text indices, feature IDs and values for each text's hashed words and word stems.

    Values are the square root of relative term frequency, so repeating a text does not change its score.
    """
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    starts, lengths = find_words(data, offsets, _SEPARATORS)
    word_counts = np.diff(np.searchsorted(starts, offsets))
    stem_hashes = mix64(
        hash_spans(data, starts, np.minimum(lengths, _STEM_BYTES)) ^ GOLDEN_GAMMA
    )
    hashes = np.stack([hash_spans(data, starts, lengths), stem_hashes]) >> np.uint64(
        64 - FEATURE_BITS
    )
    keys = np.sort(
        hashes.view(np.int64)
        | np.repeat(np.arange(len(texts)), word_counts) << FEATURE_BITS,
        axis=None,
    )
    run_starts, counts = find_runs(keys)
    text_idx, feature_ids = np.divmod(keys[run_starts], 1 << FEATURE_BITS)
    return (
        text_idx,
        feature_ids.astype(np.int32),
        np.sqrt(counts / word_counts[text_idx]).astype(np.float32),
    )


def _with_exceedance(
    docs: DataFrame, model: SeverityModel, output_col: str
) -> DataFrame:
    @F.arrow_udf("array<double>")
    def exceedance(texts: pa.Array) -> pa.Array:
        probs = model.exceedance(texts)
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(model.thresholds), probs.ravel()
        )

    return docs.withColumn(output_col, exceedance(F.make_valid_utf8(text_or_empty())))


def _sample_features(
    docs: DataFrame,
    doc_grades: DataFrame,
    grade_counts: np.ndarray,
    max_rows: int,
    max_entries: int,
) -> tuple[DataFrame, np.ndarray]:
    """Sample documents evenly across grades, in hash order within each grade, until either limit is reached.

    Returns their feature vectors, which stay on the cluster, and their grades sorted by the ``turn`` column.
    """

    @F.arrow_udf("features array<int>, values array<float>")
    def vectorize(texts: pa.Array) -> pa.Array:
        parts = []
        for chunk in iter_chunk_slices(texts, _CHUNK_BYTES):
            text_idx, *columns = text_features(texts[chunk])
            offsets = np.searchsorted(text_idx, np.arange(chunk.stop - chunk.start + 1))
            lists = [pa.ListArray.from_arrays(offsets, column) for column in columns]
            parts.append(pa.StructArray.from_arrays(lists, ["features", "values"]))
        return pa.concat_arrays(parts)

    sort_key = unit_hash("doc_id", F.lit("severity")) * F.get(
        F.lit(grade_counts.tolist()), F.col("grade")
    )
    sampled_labels = F.broadcast(
        doc_grades.withColumn("turn", sort_key).orderBy("turn").limit(max_rows)
    )
    vector = vectorize(F.make_valid_utf8(text_or_empty())).alias("vector")
    sampled_docs = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .dropDuplicates(["doc_id"])
    )
    vectors = materialize(
        sampled_docs.select("turn", "grade", vector).select("turn", "grade", "vector.*")
    )
    sort_keys, grades, sizes = (
        vectors.select("turn", "grade", F.size("features"))
        .toArrow()
        .sort_by("turn")
        .columns
    )
    cutoff = sort_keys.to_numpy()[np.cumsum(sizes) <= max_entries].max(initial=-1.0)
    return (
        vectors.filter(F.col("turn") <= float(cutoff)),
        grades.to_numpy()[sort_keys.to_numpy() <= cutoff],
    )


def _select_features(
    sample: DataFrame, observed_grades: np.ndarray, levels: np.ndarray
) -> np.ndarray:
    """Return the sorted IDs of features associated with higher grades. ``levels`` indexes ``observed_grades``."""
    doc_level = F.array_position(F.lit(observed_grades.tolist()), F.col("grade")) - 1
    entries = sample.select(
        doc_level.alias("level"), F.explode("features").alias("feature")
    )
    deviation = F.sum("level") - F.count("*") * float(levels.mean())
    z_score = (deviation - int(levels.max())) / (
        float(levels.std()) * F.sqrt(F.count("*"))
    )
    significant_features = (
        entries.groupBy("feature")
        .agg(z_score.alias("evidence"))
        .filter(F.col("evidence") > _MIN_EVIDENCE)
    )
    top_features = significant_features.orderBy(F.desc("evidence"), "feature").limit(
        MAX_WEIGHTS
    )
    return np.sort(top_features.select("feature").toArrow()["feature"].to_numpy())


def _collect_entries(sample: DataFrame, features: np.ndarray) -> tuple[np.ndarray, ...]:
    """Collect the sample in COO format (rows, columns, values), filtering to ``features`` on the executors."""

    @F.arrow_udf("columns array<int>, values array<float>")
    def filter_features(doc_features: pa.Array, values: pa.Array) -> pa.Array:
        matched_idx, col_idx = _lookup_features(
            features, pc.list_flatten(doc_features).to_numpy()
        )
        offsets = np.searchsorted(
            matched_idx,
            lengths_to_offsets(pc.list_value_length(doc_features).to_numpy()),
        )
        lists = [
            pa.ListArray.from_arrays(offsets, array)
            for array in (col_idx, pc.list_flatten(values).take(matched_idx))
        ]
        return pa.StructArray.from_arrays(lists, ["columns", "values"])

    filtered = sample.select(
        "turn", filter_features("features", "values").alias("vector")
    ).select("turn", "vector.*")
    _, columns, values = filtered.toArrow().sort_by("turn").columns
    return pc.list_parent_indices(columns).to_numpy(), *(
        pc.list_flatten(array).to_numpy() for array in (columns, values)
    )


def _lookup_features(
    features: np.ndarray, query_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``query_ids`` found in ``features``, and their positions in ``features``."""
    positions = pc.index_in(pa.array(query_ids), pa.array(features))
    return (
        pc.indices_nonzero(positions.is_valid()).to_numpy(),
        positions.drop_null().to_numpy(),
    )


def _fit_ordinal(
    matrix: tuple[np.ndarray, ...],
    num_features: int,
    levels: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by penalized maximum likelihood. Threshold gaps use log space to stay positive."""
    row_idx, col_idx, values = matrix

    def unpack_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum(
            np.concatenate(
                [
                    params[num_features : num_features + 1],
                    np.exp(params[num_features + 1 :]),
                ]
            )
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:num_features]
        bounds = np.concatenate([[-np.inf], unpack_thresholds(params), [np.inf]])
        scores = np.bincount(row_idx, values * weights[col_idx], len(levels))
        lower_margin = scores - bounds[levels]
        upper_margin = bounds[levels + 1] - scores
        # Factor sigmoid(lower_margin) - sigmoid(-upper_margin) into a product so it cannot round to zero.
        loss = (
            np.logaddexp(0, -lower_margin)
            + np.logaddexp(0, -upper_margin)
            - np.log(-np.expm1(-lower_margin - upper_margin))
        )
        gap_term = np.exp(-lower_margin - upper_margin) / -np.expm1(
            -lower_margin - upper_margin
        )
        grad_lower = sample_weights * (sigmoid(-lower_margin) + gap_term)
        grad_upper = -sample_weights * (sigmoid(-upper_margin) + gap_term)
        grad_bounds = np.bincount(levels, grad_lower, len(bounds)) + np.bincount(
            levels + 1, grad_upper, len(bounds)
        )
        grad_gaps = np.cumsum(grad_bounds[-2:0:-1])[::-1] * np.concatenate(
            [[1], np.exp(params[num_features + 1 :])]
        )
        grad_weights = penalty * weights - np.bincount(
            col_idx, values * (grad_lower + grad_upper)[row_idx], num_features
        )
        return sample_weights @ loss + penalty / 2 * weights @ weights, np.concatenate(
            [grad_weights, grad_gaps]
        )

    fitted_params = minimize(
        objective, np.zeros(num_features + levels.max()), max_steps=200
    )
    return fitted_params[:num_features], unpack_thresholds(fitted_params)
