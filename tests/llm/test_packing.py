import os
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lullwatch.llm import queries
from lullwatch.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_patterns,
)
from lullwatch.llm.tokens import DEFAULT_TOKENIZER, Encoder
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_documents_df,
    read_column_by_key,
    with_colliding_columns,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "'s",
    "'",
    "the",
    "9",
    "<|endoftext|>",
    "<|",
    "\uffff",
    "\x1c",
    "\x85",
    "\xa0",
]
FRAGMENTS += ["\xe9", "\u2003", "\u3000", "\N{GRINNING FACE}", "!", "=" * 600]


def load(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def count_best_fit_decreasing_bins(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(remaining_capacities, length)
        insort(
            remaining_capacities,
            (
                remaining_capacities.pop(index)
                if index < len(remaining_capacities)
                else capacity
            )
            - length,
        )
    return len(remaining_capacities)


@pytest.fixture(scope="module")
def tokenizer():
    return load(DEFAULT_TOKENIZER)


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def both_encoders(request):
    encoder = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], request.param))
    assert encoder.by_word == (request.param == DEFAULT_TOKENIZER)
    return encoder, load(request.param)


@settings(deadline=None, max_examples=300, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_encoder_matches_reference_tokenizer(both_encoders, texts):
    encoder, tokenizer = both_encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@given(st.lists(st.integers(1, 30), max_size=40))
def test_each_bin_includes_longest_remaining_piece_and_maximizes_fill(lengths):
    remaining = Counter(lengths)
    for pattern, num_bins in plan_patterns(Counter(lengths), 30):
        for _ in range(num_bins):
            longest, *other_lengths = sorted(remaining.elements(), reverse=True)
            subset_sums = {longest}
            for length in other_lengths:
                subset_sums |= {
                    total + length for total in subset_sums if total + length <= 30
                }
            assert (
                pattern <= remaining
                and longest in pattern
                and sum(pattern.elements()) == max(subset_sums)
            )
            remaining -= pattern
    assert not remaining


def test_plan_finds_packing_missed_by_first_fit_decreasing():
    assert plan_patterns({5: 1, 4: 2, 3: 1, 2: 2}, 10) == [
        ({5: 1, 3: 1, 2: 1}, 1),
        ({4: 2, 2: 1}, 1),
    ]


def test_plan_stays_small_for_trillions_of_pieces():
    plan = plan_patterns(
        {length: 10**12 // (length + 50) for length in range(1, 2049)}, 2048
    )
    assert len(plan) < 10_000


def test_packed_pieces_covers_each_token_once_and_is_no_worse_than_best_fit(
    spark, corpus_dir, tokenizer
):
    expected = []
    for doc_id, text in sorted(
        read_column_by_key(corpus_dir, "documents", "doc_id", "text").items()
    ):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        ends = range(len(ids), 0, -2048)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    rows = collect_sorted_rows(queries.packed_pieces(spark, corpus_dir))
    sequences = defaultdict(list)
    assert [row[:5] for row in rows] == expected

    for *_, length, _, sequence_id, offset in rows:
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            offsets == tuple(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= 2048
        )
    assert sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) <= count_best_fit_decreasing_bins(
        [row[3] for row in rows], 2048
    )


def test_sequences_concatenate_piece_tokens_including_duplicate_rows(spark, tokenizer):
    texts = ["one two three four five six seven", None, "hi", "hi"]
    pieces = tokenize_and_split(
        with_colliding_columns(make_documents_df(spark, texts, [1, 2, 3, 3])),
        capacity=5,
        end_id=50256,
    )
    packed_df = pack_pieces(with_colliding_columns(pieces), 5)
    assert_colliding_columns_preserved(packed_df)
    sequences = collect_sorted_rows(
        assemble_sequences(packed_df), "doc_ids", "offsets", "ids"
    )
    assert [
        (*metadata, tokenizer.decode(np.frombuffer(ids, "<u4"), False))
        for *metadata, ids in sequences
    ] == [
        ([1], [0], " four five six seven<|endoftext|>"),
        ([1, 3], [0, 3], "one two threehi<|endoftext|>"),
        ([3, 2], [0, 2], "hi<|endoftext|><|endoftext|>"),
    ]


def test_plan_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="between 1 and 5"):
        plan_patterns({6: 1}, 5)
