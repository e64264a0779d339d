import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lullwatch.llm import near_duplicates, queries
from lullwatch.llm.components import connected_components
from lullwatch.llm.dart_minhash import compute_signatures
from lullwatch.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from lullwatch.operators import joins
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_documents_df,
    random_text,
    read_column_by_key,
    with_colliding_columns,
)

WEIGHT_FUNCTIONS = {
    "log": lambda count: 1 + math.log(count),
    "count": float,
    "binary": lambda count: 1.0,
}


def weighted_shingles(text, size=5, weighting="log"):
    words = (text or "").lower().encode().split()
    counts = Counter(
        tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
    )
    return Counter(
        {
            shingle: WEIGHT_FUNCTIONS[weighting](count)
            for shingle, count in counts.items()
        }
    )


def jaccard(left, right):
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (left.total() + right.total() - intersection)


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(roots[node] for node in edge)
        roots = {node: low if root == high else root for node, root in roots.items()}
    return sorted(roots.items())


def brute_force_clusters(texts):
    shingles_by_id = {doc_id: weighted_shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingles_by_id.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }
    return reference_connected_components(
        texts,
        [
            (a, b)
            for a, b in pairs
            if jaccard(shingles_by_id[a], shingles_by_id[b]) >= 0.8 - 1e-12
        ],
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = random_text(rng, 1)
    return " ".join(words)


@pytest.mark.parametrize("weighting", WEIGHT_FUNCTIONS)
@pytest.mark.parametrize(
    ("words", "vocabulary"),
    [(3, 4), (40, 8), (3000, 20), (3000, 2500), (60_000, 50_000)],
)
def test_signature_match_rate_estimates_weighted_jaccard(weighting, words, vocabulary):
    rng = random.Random(words)
    texts = [
        random_text(rng, words, vocabulary),
        random_text(rng, words * 3 // 2, vocabulary),
    ]
    left_signature, right_signature = compute_signatures(
        pa.array(texts), 1, weighting, 4000
    )
    expected = jaccard(*(weighted_shingles(text, 1, weighting) for text in texts))
    assert np.mean(left_signature == right_signature) == pytest.approx(
        expected, abs=0.03
    )


def test_signatures_are_independent_of_batching():
    texts = [random_text(random.Random(size), size) for size in range(80)]
    unbatched = [
        compute_signatures(pa.array([text]), 5, "log", 64)[0] for text in texts
    ]
    assert np.array_equal(compute_signatures(pa.array(texts), 5, "log", 64), unbatched)


def test_near_duplicate_classes_match_brute_force(spark, corpus_dir):
    expected = brute_force_clusters(
        read_column_by_key(corpus_dir, "documents", "doc_id", "text")
    )
    assert collect_sorted_rows(queries.near_duplicate_classes(spark, corpus_dir)) == [
        (doc_id, root, doc_id == root) for doc_id, root in expected
    ]


def test_clusters_match_brute_force_with_skewed_buckets(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 2500)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    rng = random.Random(6)
    frequent_text = random_text(rng, 150)
    template = random_text(rng, 150)
    texts = [
        apply_random_edits(rng, frequent_text, rng.randrange(4)) for _ in range(40)
    ]
    texts += [
        apply_random_edits(rng, text, 3)
        for text in (apply_random_edits(rng, template, 3) for _ in range(25))
        for _ in range(2)
    ]
    texts += [apply_random_edits(rng, text, 3) for text in texts[40:60]]
    rng.shuffle(texts)
    expected = brute_force_clusters(dict(enumerate(texts)))
    assert 10 < len({root for _, root in expected}) < 60
    assert (
        collect_sorted_rows(near_duplicate_classes(make_documents_df(spark, texts)))
        == expected
    )


def test_dedup_keeps_one_row_per_cluster_and_applies_exact_threshold(spark):
    words = random_text(random.Random(7), 104).split()
    other_words = random_text(random.Random(8), 104).split()
    texts = [
        " ".join(part) for part in (words, words[:84], other_words, other_words[:83])
    ] + [None, "", "A  b", "A  b", "a B"]
    deduplicated_df = drop_near_duplicates(
        with_colliding_columns(
            make_documents_df(spark, texts, [0, 1, 2, 3, 4, 5, 6, 6, 7])
        )
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (doc_id, texts[doc_id]) for doc_id in (0, 2, 3, 4, 6)
    ]
    assert_colliding_columns_preserved(deduplicated_df)


def test_connected_components_on_long_chains_and_random_graphs(spark):
    rng = random.Random(9)
    chain = rng.sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((rng.randrange(150, 400), rng.randrange(150, 400)) for _ in range(160)),
    ]
    roots = connected_components(spark.createDataFrame(edges, "one long, other long"))
    assert collect_sorted_rows(roots) == [
        (node, root)
        for node, root in reference_connected_components(range(400), edges)
        if node != root
    ]


@pytest.mark.parametrize(
    "settings", [{"threshold": 0}, {"bands": 0}, {"weighting": "idf"}]
)
def test_similarity_config_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        SimilarityConfig(**settings)
