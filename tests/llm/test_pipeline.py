import random

import pytest

import corpus_pipeline
from lullwatch.llm.tables import read_corpus_table
from lullwatch.session import materialize
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    INSULTS,
    assert_colliding_columns_preserved,
    make_edge_case_corpus,
    random_text,
    with_colliding_columns,
    write_corpus,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    texts = [random_text(rng, 150) for _ in range(200)]
    texts += [
        " ".join([random_text(rng, 100), *rng.choices(INSULTS, k=5)]) for _ in range(40)
    ]
    texts += [
        texts[0],
        f"{texts[1]} more",
        f"fresh: {texts[2][:400]}",
        texts[3][:400],
        texts[201][:400],
        None,
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, "en", "ab"[doc_id % 4 > 0], text and len(text))
            for doc_id, text in enumerate(texts)
        ],
        labels=[(doc_id, 1, int(doc_id >= 200)) for doc_id in range(0, 240, 2)],
    )
    docs = with_colliding_columns(read_corpus_table(spark, data_dir, "documents"))
    results = [docs.union(docs.filter("doc_id = 7"))]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    *intermediate_dfs, packed_df = results[1:]
    assert all(df.columns == docs.columns for df in intermediate_dfs)
    assert_colliding_columns_preserved(intermediate_dfs[-1])

    non_toxic, deduplicated, spans_removed, resampled = (
        collect_sorted_rows(df, "doc_id", "text", "n_chars") for df in intermediate_dfs
    )
    assert [row[0] for row in non_toxic] == sorted([7, *range(200), *range(240, 246)])
    assert [row[0] for row in deduplicated] == [*range(200), *range(242, 246)]
    assert spans_removed == [
        *deduplicated[:200],
        (242, "fresh: ", 7),
        (244, texts[244], 400),
        (245, None, None),
    ]
    assert set(resampled) < set(spans_removed)
    assert sum(doc_id % 4 == 0 for doc_id, *_ in resampled) / len(
        resampled
    ) == pytest.approx(5 / 7, abs=0.07)
    assert collect_sorted_rows(packed_df.filter("piece = 0"), "doc_id") == [
        row[:1] for row in resampled
    ]


@pytest.mark.parametrize(
    "rows", [make_edge_case_corpus(), {}], ids=["awkward", "empty"]
)
def test_pipeline_handles_edge_case_and_empty_input(spark, tmp_path, rows):
    packed_df = corpus_pipeline.run(spark, write_corpus(tmp_path, **rows))
    assert packed_df.isEmpty() == (not rows)
    assert packed_df.filter(
        "offset + length > 2048 OR length(ids) != 4 * length"
    ).isEmpty()
