import math
import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from lullwatch.llm import fingerprints
from lullwatch.llm.fingerprints import (
    MAX_DISTANCE,
    fingerprint_distance,
    fingerprint,
    fingerprint_similarity,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, random_text


def plain_fingerprint(text):
    data, counts = (text or "").encode(), [0] * 128
    padded = bytes(4) + data
    for (high_offset, middle_offset), multiplier in zip(
        fingerprints._TRIPLETS, fingerprints._MULTIPLIERS.tolist()
    ):
        for high, middle, low in zip(
            padded[high_offset:], padded[middle_offset:], data
        ):
            counts[(high << 16 | middle << 8 | low) * multiplier % 2**32 >> 25] += 1
    quartiles = [sorted(counts)[index] for index in (31, 63, 95)]
    header = [zlib.crc32(data) % 256, int(8 * math.log2(1 + len(data)))]
    header += [64 * quartile // max(quartiles[2], 1) for quartile in quartiles[:2]]
    codes = "".join(
        str(sum(count > quartile for quartile in quartiles)) for count in counts
    )
    return f"{bytes(header).hex()}{int(codes, 4):064x}"


def reference_distance(left, right):
    left, right = bytes.fromhex(left), bytes.fromhex(right)
    header_distance = sum(
        min(2 * abs(a - b), limit) for a, b, limit in zip(left, right, [1, 127, 64, 64])
    )
    diffs = [
        abs((a >> shift & 3) - (b >> shift & 3))
        for a, b in zip(left[4:], right[4:])
        for shift in (0, 2, 4, 6)
    ]
    return header_distance + sum(6 if diff == 3 else diff for diff in diffs)


def test_fingerprint_matches_reference_implementation(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "",
        *(
            random_text(rng, num_words)
            for num_words in [*range(40), 400, 13_000, 30_000]
        ),
    ]
    actual = collect_sorted_rows(
        make_documents_df(spark, texts), "doc_id", fingerprint(F.col("text"))
    )
    assert actual == list(enumerate(map(plain_fingerprint, texts)))
    assert (
        collect_sorted_rows(make_documents_df(spark, []), fingerprint(F.col("text")))
        == []
    )


def test_distance_matches_reference_and_is_bounded(spark):
    rng = random.Random(2)
    pairs = [(rng.randbytes(36).hex(), rng.randbytes(36).hex()) for _ in range(200)]
    pairs += [("00" * 36, "ff" * 36), ("a7" * 36, "a7" * 36)]
    df = spark.createDataFrame([*pairs, (None, "00" * 36)], "one string, other string")
    actual = {
        (a, b): distance
        for a, b, distance in collect_sorted_rows(
            df, "one", "other", fingerprint_distance(F.col("one"), F.col("other"))
        )
    }
    assert actual == {pair: reference_distance(*pair) for pair in pairs} | {
        (None, "00" * 36): None
    }
    assert [actual[pair] for pair in pairs[-2:]] == [MAX_DISTANCE, 0]


def test_similarity_decreases_as_more_text_is_replaced(spark):
    rng, rows = random.Random(3), []
    for _ in range(40):
        text, replacement = random_text(rng, 500), random_text(rng, 500)
        rows += [
            (prefix_len, text, replacement[:prefix_len] + text[prefix_len:])
            for prefix_len in (0, 20, 200, 1300, 3000)
        ]
    similarity = fingerprint_similarity(
        fingerprint(F.col("text")), fingerprint(F.col("edited"))
    )
    scores = np.array(
        collect_sorted_rows(
            spark.createDataFrame(rows, "cut int, text string, edited string"),
            "cut",
            similarity,
        )
    )
    by_prefix_len = scores[:, 1].reshape(5, -1)
    assert (
        by_prefix_len[0].min() == 1
        and np.all(np.diff(by_prefix_len.mean(axis=1)) < 0)
        and by_prefix_len[1].min() > by_prefix_len[4].max()
    )
