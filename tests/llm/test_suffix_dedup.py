import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from lullwatch.llm import queries, suffix_dedup
from lullwatch.llm.arrays import flatten_bytes
from lullwatch.llm.suffix_arrays import (
    LeveledSuffixArrays,
    IndexLayout,
    sample_suffixes,
)
from lullwatch.llm.suffix_dedup import (
    SuffixIndex,
    remove_duplicate_spans,
    remove_spans,
    deduplicate_substrings,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_documents_df,
    random_text,
    read_column_by_key,
    with_colliding_columns,
)


def brute_force_dedup(texts, min_length=50):
    """Remove substrings seen in earlier documents; return the retained bytes and removed spans per ID."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        substrings, duplicate_mask = [
            data[i : i + min_length] for i in range(len(data) - min_length + 1)
        ], bytearray(len(data))
        for i, substring in enumerate(substrings):
            if substring in seen:
                duplicate_mask[i : i + min_length] = b"\1" * min_length
        seen.update(substrings)
        retained_bytes = bytes(
            value
            for value, is_duplicate in zip(data, duplicate_mask)
            if not is_duplicate
        )
        result[doc_id] = (
            retained_bytes,
            [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
        )
    return result


def collect_dedup_results(df):
    return {
        row.doc_id: (row.kept, list(map(tuple, row.removed))) for row in df.collect()
    }


def make_overlapping_texts(seed, count):
    """Generate texts that combine random words with random slices of shared and periodic passages."""
    rng = random.Random(seed)
    passages = [
        random_text(rng, 60, 5),
        random_text(rng, 60),
        "a" * 300,
        "the. " * 70,
        "aaaaaaaaaaaaaaaaaaab" * 15,
    ]
    passages.append(
        "".join(
            rng.choices(
                "\N{GRINNING FACE}\N{GRINNING FACE WITH SMILING EYES}\0z", k=200
            )
        )
    )

    def sample_fragment():
        start = rng.randrange(200)
        return rng.choice(
            [
                random_text(rng, 3),
                rng.choice(passages)[start : start + rng.choice([20, 49, 50, 51, 200])],
            ]
        )

    return [
        "".join(sample_fragment() for _ in range(rng.randrange(12)))
        for _ in range(count)
    ]


def sample_suffix_entries(layout, texts, first_id=0):
    ids = np.arange(len(texts)) + first_id
    return np.concatenate(
        list(sample_suffixes(layout, *flatten_bytes(pa.array(texts)), ids, 1 << 20))
    )


@pytest.fixture
def tiny_limits(monkeypatch):
    """Lower the limits so a small corpus produces many batches, buckets, levels, routing hops and frequent anchors."""
    limits = {
        "BATCH_BYTES": 3000,
        "BATCH_ENTRIES": 40,
        "BUCKET_BYTES": 4000,
        "FAN_OUT": 3,
        "FREQUENT_ENTRIES": 20,
    }
    for name, value in limits.items():
        monkeypatch.setattr(suffix_dedup, name, value)


def test_repeated_bytes_matches_brute_force(spark, corpus_dir):
    texts = read_column_by_key(corpus_dir, "documents", "doc_id", "text")
    assert collect_sorted_rows(queries.repeated_bytes(spark, corpus_dir)) == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (retained_bytes, spans) in brute_force_dedup(texts).items()
        for size in [len((texts[doc_id] or "").encode())]
    ]


@pytest.mark.parametrize("size", [1, 7, 50, 120])
def test_dedup_is_independent_of_batching_and_bucketing(spark, tiny_limits, size):
    texts = make_overlapping_texts(size, 200)
    index = SuffixIndex.sized_for(make_documents_df(spark, texts), size)
    assert index.layout.buckets > 9 and len(index.layout.frequent_anchors)
    deduplicated_df = remove_spans(
        make_documents_df(spark, texts), index.scan(make_documents_df(spark, texts))
    )
    assert collect_dedup_results(deduplicated_df) == brute_force_dedup(
        dict(enumerate(texts)), size
    )


def test_saved_index_handles_out_of_order_batches(spark, tmp_path, tiny_limits):
    texts = make_overlapping_texts(0, 90)
    docs = make_documents_df(spark, texts)
    first_spans, index = SuffixIndex.sized_for(
        docs.filter("doc_id < 30"), growth=3
    ).add(docs.filter("doc_id >= 60"))
    second_spans, index = index.add(docs.filter("doc_id < 30"))
    index.save(f"{tmp_path}/index")
    third_spans = SuffixIndex.load(spark, f"{tmp_path}/index").scan(
        docs.filter("doc_id BETWEEN 30 AND 59")
    )
    spans = (
        first_spans.union(second_spans)
        .union(third_spans)
        .groupBy("doc_id")
        .agg({"spans": "collect_list"})
        .toDF("doc_id", "lists")
    )
    deduplicated_df = remove_spans(
        docs, spans.selectExpr("doc_id", "flatten(lists) AS spans")
    )
    assert collect_dedup_results(deduplicated_df) == brute_force_dedup(
        dict(enumerate(texts))
    )


def test_levels_are_sorted_and_level_count_is_logarithmic():
    rng = random.Random(2)
    suffix_arrays = LeveledSuffixArrays(IndexLayout())
    for batch in range(100):
        suffix_arrays.add(
            sample_suffix_entries(suffix_arrays.layout, [random_text(rng, 300)], batch)
        )
        size_classes = [len(level).bit_length() for level in suffix_arrays.levels]
        assert (
            size_classes == sorted(set(size_classes), reverse=True)
            and len(size_classes) <= 8
        )
    for level in suffix_arrays.levels:
        assert list(suffix_arrays.layout.anchors(level)) == sorted(
            suffix_arrays.layout.anchors(level)
        )


def test_index_stays_small_for_duplicate_and_periodic_text():
    suffix_arrays = LeveledSuffixArrays(IndexLayout())
    text = random_text(random.Random(3), 100)
    for batch in range(10):
        suffix_arrays.add(
            sample_suffix_entries(suffix_arrays.layout, [text] * 100, -100 * batch)
        )
    assert sum(map(len, suffix_arrays.levels)) == len(
        sample_suffix_entries(suffix_arrays.layout, [text])
    )
    assert (
        len(
            sample_suffix_entries(
                suffix_arrays.layout, ["a" * 500_000, "the. " * 100_000]
            )
        )
        < 100
    )


def test_frequent_phrase_in_varying_contexts_does_not_skew_buckets():
    rng = random.Random(4)
    entries = sample_suffix_entries(
        IndexLayout(),
        [
            f"{random_text(rng, 3)} all rights reserved by us {random_text(rng, 3)}"
            for _ in range(3000)
        ],
    )
    anchors, counts = np.unique(
        IndexLayout().anchor_hashes(entries), return_counts=True
    )
    _, buckets = IndexLayout(50, 20, anchors[counts > 100]).route(entries, range(20))
    assert counts.max() > 0.1 * len(entries) and np.bincount(
        buckets
    ).max() < 0.07 * len(buckets)


def test_dedup_preserves_utf8_boundaries_and_other_columns(spark):
    shared = random_text(random.Random(5), 30)
    texts = [
        f"\xe9{shared}\xe9",
        f"\u0169{shared}\xe8",
        shared,
        None,
        "",
        f"{shared}!",
        f"{shared}!",
    ]
    deduplicated_df = deduplicate_substrings(
        with_colliding_columns(make_documents_df(spark, texts, [0, 1, 2, 3, 4, 5, 5]))
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (0, texts[0]),
        (1, "\u0169\xe8"),
        (3, None),
        (4, ""),
        *[(5, "!")] * 2,
    ]
    assert_colliding_columns_preserved(deduplicated_df)


def test_dedup_overwrites_existing_output_columns(spark):
    docs = make_documents_df(spark, ["abc", "xbc"]).selectExpr(
        "*", "1 AS kept", "2 AS removed", "3 AS spans"
    )
    assert collect_dedup_results(remove_duplicate_spans(docs, 2)) == {
        0: (b"abc", []),
        1: (b"x", [(1, 3)]),
    }
