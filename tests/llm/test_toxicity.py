import random

import numpy as np
import pytest

from lullwatch.llm import queries, toxicity
from lullwatch.llm.tables import read_corpus_table
from lullwatch.llm.toxicity import drop_toxic, fit_severity, score_severity
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    INSULTS,
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents_df,
    random_text,
    read_column_by_key,
    with_colliding_columns,
)


def make_text_for_grade(rng, grade):
    """Generate random text with more synthetic insults for higher grades."""
    return " ".join(
        [random_text(rng, 60), *rng.choices(INSULTS, k=[0, 2, 8, 24][grade])]
    )


def make_labels_df(spark, grades):
    return spark.createDataFrame(list(enumerate(grades)), "doc_id long, grade int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    grades = rng.choices(range(4), [6, 2, 1, 1], k=900)
    docs = with_colliding_columns(
        make_documents_df(spark, [make_text_for_grade(rng, grade) for grade in grades])
    )
    return fit_severity(
        docs.union(docs), make_labels_df(spark, grades), grades=4, max_rows=500
    )


def test_predicts_ordinal_grades_for_unseen_texts(spark, model):
    rng, grades = random.Random(2), [0, 1, 2, 3] * 50
    scored_df = score_severity(
        make_documents_df(spark, [make_text_for_grade(rng, grade) for grade in grades]),
        model,
    )
    _, predicted, severity = np.array(
        collect_sorted_rows(scored_df, "doc_id", "grade", "expected_severity")
    ).T
    assert np.all(np.diff(model.thresholds) > 0)
    assert (
        np.mean(predicted == grades) > 0.95 and np.abs(severity - grades).mean() < 0.1
    )


def test_ordinal_fit_recovers_true_parameters():
    rng, num_rows = np.random.default_rng(3), 20_000
    features = rng.normal(size=(num_rows, 2))
    grades = np.searchsorted(
        [-1.0, 0.5, 2.0], features @ [1.5, -0.7] + rng.logistic(size=num_rows)
    )
    coo_matrix = (
        np.repeat(np.arange(num_rows), 2),
        np.tile([0, 1], num_rows),
        features.ravel(),
    )
    weights, thresholds = toxicity._fit_ordinal(
        coo_matrix, 2, grades, np.ones(num_rows), penalty=0.01
    )
    assert [*weights, *thresholds] == pytest.approx(
        [1.5, -0.7, -1.0, 0.5, 2.0], abs=0.06
    )


def test_fit_collects_only_selected_features(spark, monkeypatch):
    rng = random.Random(5)
    grades = [0, 2] * 100
    collected_tables = []
    # Each synthetic text has 500 words unique to it; every second text also contains insults.
    texts = [
        " ".join([*(f"{rng.getrandbits(64):x}" for _ in range(500)), *INSULTS[:grade]])
        for grade in grades
    ]
    docs = make_documents_df(spark, texts)
    original_to_arrow = type(docs).toArrow
    monkeypatch.setattr(
        type(docs),
        "toArrow",
        lambda df: collected_tables.append(original_to_arrow(df))
        or collected_tables[-1],
    )
    fitted_model = fit_severity(docs, make_labels_df(spark, grades), grades=3)
    assert sum(table.nbytes for table in collected_tables) < 100 * len(texts)
    assert collect_sorted_rows(
        score_severity(docs, fitted_model), "doc_id", "grade"
    ) == list(enumerate(grades))


def test_drop_toxic_keeps_edge_case_and_duplicate_rows_and_scores_full_text(
    spark, model
):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(random.Random(4), 100_000) + " DOLT, oaf!" * 5000,
    ]
    docs = with_colliding_columns(make_documents_df(spark, texts))
    filtered_df = drop_toxic(docs.union(docs), model)
    assert collect_sorted_rows(filtered_df, "doc_id") == sorted(
        [(doc_id,) for doc_id in range(len(EDGE_CASE_TEXTS))] * 2
    )
    assert_colliding_columns_preserved(filtered_df)
    assert drop_toxic(docs, model, max_grade=3).count() == len(texts)


@pytest.mark.parametrize(
    ("grades", "severity"),
    [([], 0.0), ([None, 7, -1], 0.0), ([0, 0], 0.0), ([1, 1], 1.0)],
)
def test_grade_without_training_examples_is_never_predicted(spark, grades, severity):
    docs = make_documents_df(spark, ["a", None, "c"])
    scored_df = score_severity(
        docs, fit_severity(docs, make_labels_df(spark, grades), grades=3)
    )
    assert (
        collect_sorted_rows(scored_df, "expected_severity", "grade")
        == [(severity, severity)] * 3
    )


def test_precision_and_recall_on_held_out_documents(spark, data_root):
    docs, labels = (
        read_corpus_table(spark, data_root / "sf0.1", name)
        for name in ("documents", "labels")
    )
    fitted_model = fit_severity(
        docs,
        labels.filter("doc_id % 4 != 0").withColumnRenamed("toxic", "grade"),
        grades=2,
    )
    held_out_df = score_severity(
        docs.join(labels.filter("doc_id % 4 = 0"), "doc_id"), fitted_model
    )
    y_true, y_pred = np.array(collect_sorted_rows(held_out_df, "toxic", "grade")).T
    assert y_true[y_pred == 1].mean() > 0.95 and y_pred[y_true == 1].mean() > 0.8


def test_toxicity_scores_covers_every_document(spark, corpus_dir):
    rows = collect_sorted_rows(queries.toxicity_scores(spark, corpus_dir))
    assert [row[0] for row in rows] == sorted(
        read_column_by_key(corpus_dir, "documents", "doc_id", "lang")
    )
    for _, toxic, severity, grade, probability in rows:
        assert (
            toxic == (grade > 0) == (probability > 0.5)
            and probability <= severity <= 2 * probability
        )
