"""Locality-sensitive text fingerprints modelled on TLSH (Oliver et al., 2013).

Triplets from a five-byte sliding window are hashed into 128 buckets. A fingerprint consists of a header
(checksum, text length and quartile ratios) followed by a two-bit quartile code for each bucket's
count. It is always 72 hexadecimal digits long, regardless of text length.
"""

from __future__ import annotations

import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lullwatch.llm.arrays import rows_to_binary, flatten_bytes, mix64, iter_chunk_slices

_WINDOW = 5
_BUCKET_BITS = 7
_BUCKETS = 1 << _BUCKET_BITS
# A triplet is a window's last byte plus two earlier bytes, so the sliding window counts each triplet once.
_TRIPLETS = list(combinations(range(_WINDOW - 1), 2))
_MULTIPLIERS = mix64(np.arange(len(_TRIPLETS))).astype(np.uint32) | 1
_CACHE_CHUNK_SIZE = 1 << 16

# Maximum contribution of each component to the distance. Buckets in opposite quartiles count double.
_MAX_BUCKET_DISTANCE = 6
_MAX_LENGTH_DISTANCE = 127
_MAX_RATIO_DISTANCE = 64
MAX_DISTANCE = (
    1 + _MAX_LENGTH_DISTANCE + 2 * _MAX_RATIO_DISTANCE + _BUCKETS * _MAX_BUCKET_DISTANCE
)


def fingerprint(text: Column) -> Column:
    """Compute the fingerprint of a full text, even one shorter than the window. Null is treated as empty."""

    @F.arrow_udf("binary")
    def digest(texts: pa.Array) -> pa.Array:
        return rows_to_binary(
            np.concatenate(
                [
                    _compute_digests(texts[chunk_slice])
                    for chunk_slice in iter_chunk_slices(texts, _CACHE_CHUNK_SIZE, 256)
                ]
            )
        )

    return F.lower(F.hex(digest(F.coalesce(text, F.lit("")).cast("binary"))))


def fingerprint_distance(left: Column, right: Column) -> Column:
    """Return the distance between two fingerprints, from 0 (equal) to ``MAX_DISTANCE``, or null if either is null."""

    def parse_field(digest: Column, offset: int, num_bytes: int) -> Column:
        return F.conv(F.substring(digest, 2 * offset + 1, 2 * num_bytes), 16, 10).cast(
            "long"
        )

    def header_distance(offset: int, weight: int, limit: int) -> Column:
        return F.least(
            F.abs(parse_field(left, offset, 1) - parse_field(right, offset, 1))
            * weight,
            F.lit(limit),
        )

    def bucket_distance(offset: int) -> Column:
        """Sum the distances of the 16 bucket codes starting at byte ``offset``.

        Codes one apart differ in the low bit, codes two apart in the high bit, and 0 and 3 in both.
        """
        codes = parse_field(left, offset, 4)
        low_bit_mask = 0x55555555
        diff_bits = codes.bitwiseXOR(parse_field(right, offset, 4))
        low = diff_bits.bitwiseAND(low_bit_mask)
        high = F.shiftright(diff_bits, 1).bitwiseAND(low_bit_mask)
        outer_quartile_mask = F.bitwise_not(codes.bitwiseXOR(F.shiftright(codes, 1)))
        two_apart = high.bitwiseAND(F.bitwise_not(low))
        three_apart = high.bitwiseAND(low).bitwiseAND(outer_quartile_mask)
        return (
            F.bit_count(low)
            + 2 * F.bit_count(two_apart)
            + (_MAX_BUCKET_DISTANCE - 1) * F.bit_count(three_apart)
        )

    distances = [header_distance(0, 1, 1), header_distance(1, 2, _MAX_LENGTH_DISTANCE)]
    distances += [header_distance(offset, 2, _MAX_RATIO_DISTANCE) for offset in (2, 3)]
    return sum(
        distances
        + [bucket_distance(offset) for offset in range(4, 4 + _BUCKETS // 4, 4)]
    ).cast("int")


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Rescale ``fingerprint_distance`` to a similarity in [0, 1], where 1 means equal fingerprints."""
    return 1 - fingerprint_distance(left, right) / MAX_DISTANCE


def _compute_digests(texts: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(texts)
    counts = _bucket_counts(data, offsets)
    quartiles = np.sort(counts, axis=1)[:, _BUCKETS // 4 - 1 : -1 : _BUCKETS // 4]
    codes = (counts[:, :, None] > quartiles[:, None, :]).sum(axis=2)
    checksums = [
        zlib.crc32(data[start:end]) & 0xFF for start, end in zip(offsets, offsets[1:])
    ]
    length_codes = np.floor(8 * np.log2(1 + np.diff(offsets)))
    ratios = 64 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)
    body = codes.reshape(len(counts), -1, 4) @ [64, 16, 4, 1]
    return np.column_stack([checksums, length_codes, ratios, body]).astype(np.uint8)


def _bucket_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the triplets in each hash bucket for each text.

    Texts are left-padded with four zero bytes so that every byte ends one window and no window spans two texts.
    """
    pad_width = _WINDOW - 1
    num_texts = len(offsets) - 1
    padded = np.insert(data, np.repeat(offsets[:-1], pad_width), 0)
    # Runs of windows alternately end in text and in padding. The latter go to an extra row that is dropped.
    boundaries = (
        np.column_stack([offsets[:-1], offsets[1:]])
        + pad_width * np.arange(num_texts)[:, None]
    ).ravel()
    row_offsets = (
        np.column_stack([np.arange(num_texts), np.full(num_texts, num_texts)]).ravel()[
            :-1
        ]
        * _BUCKETS
    )
    counts = np.zeros((num_texts + 1) * _BUCKETS, np.int64)
    for start in range(0, len(padded) - pad_width, _CACHE_CHUNK_SIZE):
        chunk = padded[start : start + _CACHE_CHUNK_SIZE + pad_width].astype(np.uint32)
        num_windows = len(chunk) - pad_width
        window_row_offsets = np.repeat(
            row_offsets, np.diff(boundaries.clip(start, start + num_windows))
        )
        high, middle = chunk << 16, chunk << 8
        for (first, second), multiplier in zip(_TRIPLETS, _MULTIPLIERS):
            triplet = (
                high[first : first + num_windows]
                | middle[second : second + num_windows]
            )
            triplet |= chunk[pad_width:]
            triplet *= multiplier
            triplet >>= 32 - _BUCKET_BITS
            counts += np.bincount(window_row_offsets + triplet, minlength=len(counts))
    return counts.reshape(-1, _BUCKETS)[:-1]
