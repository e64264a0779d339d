"""Pack documents into bounded-length training sequences with the minimum bin slack heuristic.

Pieces of equal length are interchangeable, so packing is planned on the length histogram, which
has at most ``capacity`` rows regardless of corpus size. The plan is a list of patterns with repeat
counts. Each piece then gets a global row number, ordered by length, which alone determines its
sequence and offset. All partitions therefore share one packing plan.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lullwatch.llm.arrays import (
    expand_indices,
    lengths_to_offsets,
    iter_chunk_slices,
    release_memory_after,
)
from lullwatch.llm.frames import (
    array_literal,
    search_sorted,
    add_row_numbers,
    unused_column_name,
    text_or_empty,
)
from lullwatch.llm.tokens import ID_TYPE, Encoder
from lullwatch.session import materialize

_CHUNK_BYTES = 2 << 20


def tokenize_and_split(
    docs: DataFrame, capacity: int, end_id: int = 0, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces if it exceeds ``capacity``.

    The first piece holds the remainder and all others are full. Each output row has ``doc_id``, the
    ``piece`` index, its ``start`` token offset in the document, its ``length``, and ``ids`` as
    little-endian 32-bit integers. Null or empty text yields one piece containing only ``end_id``.
    Duplicate rows are processed independently.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    encoder = Encoder(tokenizer_path)

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
                ids, offsets = encoder.encode(batch["text"][chunk])
                ids = np.insert(ids, offsets[1:], end_id)
                doc_lengths = np.diff(offsets) + 1
                doc_idx, piece_idx = expand_indices(-(-doc_lengths // capacity))
                end = (doc_lengths[doc_idx] - 1) % capacity + 1 + piece_idx * capacity
                start = np.maximum(end - capacity, 0)
                buffers = [
                    None,
                    pa.py_buffer(lengths_to_offsets(end - start) * ID_TYPE.itemsize),
                    pa.py_buffer(ids),
                ]
                packed_ids = pa.Array.from_buffers(
                    pa.large_binary(), len(doc_idx), buffers
                ).cast(pa.binary())
                columns = [
                    batch["doc_id"][chunk].take(doc_idx),
                    piece_idx.astype(np.int32),
                    start,
                    end - start,
                    packed_ids,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "piece", "start", "length", "ids"]
                )

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(
        lambda batches: release_memory_after(tokenize_batches(batches)),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset``, both contiguous from 0. Other columns are preserved.

    Pieces of equal length are ordered by a hash of ``doc_id`` and ``piece``, so the result is deterministic.
    """
    pieces = materialize(pieces)
    row_number_col = unused_column_name(pieces, "number")
    slot_col = unused_column_name(pieces, "slot")
    numbered_df, _ = add_row_numbers(
        pieces, ["length", F.xxhash64("doc_id", "piece")], row_number_col
    )

    # A slot is the space reserved for one piece length across all sequences that use one pattern.
    slots, num_sequences = [], 0
    for pattern, repeats in plan_patterns(
        dict(pieces.groupBy("length").count().collect()), capacity
    ):
        offsets = accumulate(
            (length * count for length, count in pattern.items()), initial=0
        )
        slots += [
            (length, num_sequences, start, count, count * repeats)
            for (length, count), start in zip(pattern.items(), offsets)
        ]
        num_sequences += repeats
    _, *lookup_tables, slot_sizes = zip(*sorted(slots)) if slots else [()] * 5
    slot_starts = list(accumulate(slot_sizes, initial=0))
    first_sequence, offset, count, slot_start = (
        F.get(array_literal(table), F.col(slot_col))
        for table in (*lookup_tables, slot_starts)
    )
    rank = F.col(row_number_col) - slot_start
    return (
        numbered_df.withColumn(
            slot_col,
            search_sorted(
                F.col(row_number_col), array_literal(slot_starts), len(slot_starts)
            )
            - 1,
        )
        .withColumn("sequence_id", first_sequence + F.call_function("div", rank, count))
        .withColumn("offset", offset + rank % count * F.col("length"))
        .drop(row_number_col, slot_col)
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed_df.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def plan_patterns(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[Counter, int]]:
    """Return (length pattern, repeat count) pairs that exactly cover the pieces in ``histogram``.

    Each bin starts with the longest remaining piece and is filled with the combination that minimizes
    slack (Gupta and Ho, 1999; Fleszar and Hindi, 2002). That combination stays optimal until one of
    its lengths runs out, so all its repeats are allocated in one step.
    """
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"every length must be between 1 and {capacity}")
    remaining = {
        length: histogram[length] for length in sorted(histogram, reverse=True)
    }
    plan = []
    while remaining:
        longest = next(iter(remaining))
        pattern = Counter([longest]) + _best_subset_sum(
            remaining | {longest: remaining[longest] - 1}, capacity - longest
        )
        repeats = min(remaining[length] // count for length, count in pattern.items())
        plan.append((pattern, repeats))
        for length, count in pattern.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del remaining[length]
    return plan


def _best_subset_sum(available: Mapping[int, int], max_sum: int) -> Counter:
    """Return the multiset of lengths with the largest sum up to ``max_sum``, using bitset subset sum.

    ``available`` must be ordered by descending length. The search stops at the first exact fit, which
    saves short pieces for the bins that will need them most.
    """
    reachable, mask, steps = 1, (2 << max_sum) - 1, []
    for length, count in available.items():
        for _ in range(min(count, max_sum // length)):
            next_reachable = (reachable | reachable << length) & mask
            if next_reachable == reachable:
                break
            steps.append((length, reachable))
            reachable = next_reachable
        if reachable >> max_sum:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += 1
            total -= length
    return selected
