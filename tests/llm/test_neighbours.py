import math

import numpy as np
import pytest

from lullwatch.llm import neighbours, queries
from lullwatch.llm.neighbours import (
    CollisionCounting,
    exhaustive,
    nearest_neighbours,
    recall,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import read_column_by_key, with_colliding_columns


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<float>")


def dot_product(left, right):
    return math.fsum(a * b for a, b in zip(left, right))


def test_nearest_embeddings_reaches_90_percent_recall_with_exact_scores(
    spark, corpus_dir
):
    vectors = {
        vec_id: vector
        for vec_id, vector in read_column_by_key(
            corpus_dir, "embeddings", "vec_id", "embedding"
        ).items()
        if vector
        and any(vector)
        and all(value is not None and math.isfinite(value) for value in vector)
    }
    rows = collect_sorted_rows(queries.nearest_embeddings(spark, corpus_dir))
    hits = 0
    query_ids = sorted(vec_id for vec_id in vectors if vec_id % 20 == 0)
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 21)
    ]
    for query_id in query_ids:
        expected_scores = {
            vec_id: dot_product(vectors[query_id], vector)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        actual_scores = {
            vec_id: score
            for row_query_id, _, vec_id, score in rows
            if row_query_id == query_id
        }
        assert actual_scores == pytest.approx(
            {vec_id: expected_scores[vec_id] for vec_id in actual_scores}, rel=1e-12
        )
        assert list(actual_scores) == sorted(
            actual_scores, key=lambda vec_id: (-actual_scores[vec_id], vec_id)
        )
        hits += len(
            actual_scores.keys()
            & sorted(
                expected_scores, key=lambda vec_id: (-expected_scores[vec_id], vec_id)
            )[:20]
        )
    assert hits >= 0.9 * len(rows)


def test_recall_holds_across_tiles_with_varying_norms_and_many_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "BLOCK_VALUES", 64 * 700)
    monkeypatch.setattr(neighbours, "GROUP_VALUES", 64 * 60)
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(3000, 16)) * rng.lognormal(size=(3000, 1))
    matrix[::3] = 5 * matrix[0]
    vectors = with_colliding_columns(
        make_embeddings_df(spark, enumerate(matrix.tolist()))
    )
    query_vectors = vectors.filter("vec_id % 20 = 0")
    assert (
        recall(
            nearest_neighbours(vectors, query_vectors, 10),
            nearest_neighbours(vectors, query_vectors, 10, exhaustive),
        )
        >= 0.95
    )


def test_collision_counting_prunes_most_candidates(monkeypatch):
    vectors, candidate_counts, original_best = (
        np.random.default_rng(2).normal(size=(16_000, 64)),
        [],
        neighbours._best,
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = [set(indices) for indices, _ in exhaustive(vectors, vectors[:50], 20)]
    monkeypatch.setattr(
        neighbours,
        "_best",
        lambda *args: candidate_counts.append(len(args[2])) or original_best(*args),
    )
    actual = [
        set(indices) for indices, _ in CollisionCounting()(vectors, vectors[:50], 20)
    ]
    assert sum(len(a & b) for a, b in zip(actual, expected)) >= 0.95 * 50 * 20
    assert sum(candidate_counts) < 0.3 * 50 * len(vectors)


def test_handles_ties_few_candidates_mismatched_dimensions_and_duplicate_rows(spark):
    rows = [
        (5, [1.0, 0.0]),
        (5, [1.0, 0.0]),
        (9, [2.0, 1.0]),
        (7, [2.0, 3.0]),
        (1, [-1.0, 0.0]),
        (2, [9.0]),
    ]
    vectors = make_embeddings_df(spark, [*rows, (None, [9.0, 9.0])])
    neighbours_df = nearest_neighbours(vectors, vectors.filter("vec_id IN (2, 5)"), 20)
    assert collect_sorted_rows(neighbours_df) == [
        (5, 1, 7, 2.0),
        (5, 2, 9, 2.0),
        (5, 3, 1, -1.0),
    ]
