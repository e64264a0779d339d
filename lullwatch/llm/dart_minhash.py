"""Weighted word shingles and their DartMinHash signatures (Christiani, "DartMinHash", 2020).

Each shingle has a weight-by-rank quadrant of random points (darts), generated by a Poisson process of
rate 1 seeded only by the shingle's hash. A dart hits a text if it lies below the text's weight for that
shingle. Each dart maps to one signature coordinate, which keeps the hit with the lowest rank.
Two texts then match in a coordinate with probability equal to their weighted Jaccard similarity.

Darts are only generated up to a rank that fills all coordinates. A text of ``n`` shingles thus costs
``n + k log k`` steps for ``k`` coordinates, compared with ``n * k`` for classic MinHash.
"""

from __future__ import annotations

import math
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lullwatch.llm.arrays import (
    GOLDEN_GAMMA,
    byte_lookup_table,
    expand_indices,
    find_words,
    flatten_bytes,
    hash_spans,
    mix64,
    iter_chunk_slices,
    find_runs,
)

# Weighting schemes that map a shingle's frequency in a text to its weight.
WEIGHTINGS = {
    "log": lambda counts: 1 + np.log(counts),
    "count": lambda counts: counts.astype(float),
    "binary": lambda counts: np.ones(len(counts)),
}

_WHITE_SPACE = byte_lookup_table(string.whitespace.encode())
_TEXT_BITS = np.uint64(6)
_CHUNK_BYTES = 1 << 18
_POISSON_CDF = (
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]) * 2**32
).astype(np.uint32)


class Shingles(NamedTuple):
    """Distinct shingles for a batch of texts, grouped by text. Every text has at least one."""

    text: np.ndarray
    element: np.ndarray
    weight: np.ndarray


def extract_shingles(texts: pa.Array, shingle_words: int, weighting: str) -> Shingles:
    """Extract weighted shingles of ``shingle_words`` lowercased, whitespace-delimited words.

    A text with fewer words, or none, yields a single shingle.
    """
    chunks = []
    for chunk_slice in iter_chunk_slices(texts, _CHUNK_BYTES, 1 << int(_TEXT_BITS)):
        data, offsets = flatten_bytes(pc.utf8_lower(texts[chunk_slice]))
        starts, lengths = find_words(data, offsets, _WHITE_SPACE)
        word_hashes = np.concatenate(
            [hash_spans(data, starts, lengths), np.zeros(shingle_words, np.uint64)]
        )
        word_offsets = np.searchsorted(starts, offsets)
        word_counts = np.diff(word_offsets)
        text_idx, position = expand_indices(
            np.maximum(word_counts - shingle_words + 1, 1)
        )
        word_idx = word_offsets[text_idx] + position
        available_words = word_counts[text_idx]
        shingle_hashes = np.zeros(len(text_idx), np.uint64)
        for i in range(shingle_words):
            shingle_hashes = shingle_hashes * GOLDEN_GAMMA + word_hashes[
                word_idx + i
            ] * (i < available_words)
        # Pack the text index into the high bits so that a single sort groups by text and shingle.
        keys = np.sort(
            text_idx.astype(np.uint64) << (np.uint64(64) - _TEXT_BITS)
            | mix64(shingle_hashes) >> _TEXT_BITS
        )
        run_starts, counts = find_runs(keys)
        chunks.append(
            (
                text_idx[run_starts] + chunk_slice.start,
                keys[run_starts] << _TEXT_BITS,
                WEIGHTINGS[weighting](counts),
            )
        )
    return Shingles(*map(np.concatenate, zip(*chunks)))


def compute_signatures(
    texts: pa.Array, shingle_words: int, weighting: str, num_hashes: int
) -> np.ndarray:
    """Return each text's signature: ``num_hashes`` 16-bit fingerprints, one per coordinate's lowest-rank dart."""
    signatures = np.zeros((len(texts), num_hashes), "<u2")
    for chunk_slice in iter_chunk_slices(texts, _CHUNK_BYTES, 32):
        signatures[chunk_slice] = _min_rank_darts(
            extract_shingles(texts[chunk_slice], shingle_words, weighting), num_hashes
        )
    return signatures


def _min_rank_darts(shingles: Shingles, num_hashes: int) -> np.ndarray:
    """Return the fingerprint of the lowest-rank dart for each text and coordinate.

    The initial rank limit fills all coordinates for most texts. The rest are retried with the limit doubled.
    """
    rank_limits = (
        num_hashes
        * (math.log(num_hashes) + 2)
        / np.bincount(shingles.text, shingles.weight)
    )
    min_ranks = np.full((len(rank_limits), num_hashes), np.inf)
    fingerprints = np.zeros(min_ranks.shape, np.uint16)
    while len(shingles.text):
        text_idx, ranks, dart_hashes = _generate_dart_hits(
            shingles, rank_limits[shingles.text]
        )
        flat_idx = text_idx * num_hashes + (
            (dart_hashes >> np.uint64(32)).view(np.int64) * num_hashes >> 32
        )
        np.minimum.at(min_ranks.ravel(), flat_idx, ranks)
        is_min_rank = ranks == min_ranks.ravel()[flat_idx]
        fingerprints.ravel()[flat_idx[is_min_rank]] = dart_hashes[is_min_rank].astype(
            np.uint16
        )
        needs_retry = np.isinf(min_ranks).any(axis=1)[shingles.text]
        shingles, rank_limits = (
            Shingles(*(column[needs_retry] for column in shingles)),
            2 * rank_limits,
        )
    return fingerprints


def _generate_dart_hits(
    shingles: Shingles, rank_limits: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the text index, rank and hash of each dart below its shingle's weight and rank limit.

    Region ``(a, b)`` covers ``2**a`` units of weight from ``2**a - 1`` and ``2**b`` units of rank from
    ``2**b - 1``. It is split into ``2**b`` by ``2**a`` unit-area cells, each with its own hash-seeded darts.
    Cells span less rank at large weights and less weight at large ranks, so few darts are rejected.
    """
    hits = []
    for a in range(int(shingles.weight.max() + 1).bit_length()):
        eligible_idx = np.flatnonzero(shingles.weight > 2**a - 1)
        for b in range(int(rank_limits[eligible_idx].max(initial=0) + 1).bit_length()):
            active_idx = eligible_idx[rank_limits[eligible_idx] > 2**b - 1]
            cell_width = 2.0 ** (a - b)
            x_limit = (shingles.weight[active_idx] - (2**a - 1)) / cell_width
            y_limit = (rank_limits[active_idx] - (2**b - 1)) * cell_width
            num_cols = np.minimum(np.ceil(x_limit), 2**b).astype(int)
            num_rows = np.minimum(np.ceil(y_limit), 2**a).astype(int)
            shingle_idx, grid_idx = expand_indices(num_cols * num_rows)
            column, row = (
                np.divmod(grid_idx, num_rows[shingle_idx])
                if a
                else (grid_idx, np.zeros_like(grid_idx))
            )
            seeds = mix64(
                shingles.element[active_idx][shingle_idx]
                + ((column << a | row) << 12 | a << 6 | b).view(np.uint64)
                * GOLDEN_GAMMA
            )

            cell_idx, dart_idx = expand_indices(_sample_poisson(seeds))
            position_bits = mix64(seeds[cell_idx] + dart_idx.view(np.uint64))
            x, y = (position_bits.view(np.uint32).reshape(-1, 2) * 2.0**-32).T
            shingle_idx = shingle_idx[cell_idx]
            y = row[cell_idx] + y
            hit_idx = np.flatnonzero(
                (column[cell_idx] + x < x_limit[shingle_idx])
                & (y < y_limit[shingle_idx])
            )
            hits.append(
                (
                    shingles.text[active_idx][shingle_idx[hit_idx]],
                    2**b - 1 + y[hit_idx] / cell_width,
                    mix64(position_bits[hit_idx]),
                )
            )
    return tuple(map(np.concatenate, zip(*hits)))


def _sample_poisson(seeds: np.ndarray) -> np.ndarray:
    """Return a deterministic Poisson(1) sample for each seed."""
    draws = seeds.astype(np.uint32)
    counts = np.zeros(len(seeds), np.uint8)
    for threshold in _POISSON_CDF:
        counts += draws > threshold
    return counts
