"""Sampled suffix arrays, and the LSM-style levels of them that a task maintains for each bucket.

A *window* is a ``min_bytes``-byte substring of one document. Its *anchor* (minimizer) is the shorter
substring within it that has the smallest hash, so equal windows have equal anchors at the same
offset. Each suffix array holds only the suffixes that start at anchors, sorted by anchor bytes
(Grabowski and Raniszewski, "Sampling the suffix array with minimizers", 2015). This samples about
one suffix in eighteen, yet any two equal windows fall in the same run of the array.

An *entry* is one sampled suffix. It stores the bytes around its anchor, so an array can be
partitioned into buckets, shuffled and merged without the source documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from lullwatch.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64_view,
    hash_spans,
    mix64,
    concat_ranges,
    find_runs,
)

_MAX_STRINGS_PER_ENTRY = 48
_CACHE_CHUNK_SIZE = 1 << 15
_ONE = np.uint64(1)


@dataclass(frozen=True)
class IndexLayout:
    """The entry format and bucket assignment shared by all parts of an index."""

    min_bytes: int = 50
    buckets: int = 1
    frequent_anchors: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    @property
    def anchor_bytes(self) -> int:
        return max(self.min_bytes // 3, self.min_bytes + 1 - _MAX_STRINGS_PER_ENTRY, 1)

    @property
    def reach(self) -> int:
        """The maximum distance in bytes from the start of a window to its anchor."""
        return self.min_bytes - self.anchor_bytes

    @property
    def entry(self) -> np.dtype:
        """The structured dtype of an entry.

        ``context`` starts at byte ``offset`` of the document, and its ``j``-th window at ``offset + j``.
        Bit ``j`` is set in ``fresh`` if no smaller ``doc_id`` is known to contain that window, and in
        ``repeated`` if one is. In periodic text the windows recur for another ``stretch`` bytes.
        """
        header_fields = [
            ("doc_id", "<i8"),
            ("offset", "<i4"),
            ("stretch", "<i4"),
            ("fresh", "<u8"),
            ("repeated", "<u8"),
        ]
        return np.dtype(
            [*header_fields, ("context", "u1", (self.reach + self.min_bytes,))]
        )

    def anchors(self, entries: np.ndarray) -> np.ndarray:
        """Return the anchors as byte strings, which are the sort keys of the suffix array."""
        return _as_strings(entries["context"][:, self.reach : self.min_bytes])

    def anchor_hashes(self, entries: np.ndarray) -> np.ndarray:
        return _hash_rows(entries["context"][:, self.reach : self.min_bytes]).view(
            np.int64
        )

    def route(
        self, entries: np.ndarray, fallback_buckets: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the entries, in order, and their buckets. Equal fresh windows always share a bucket.

        Entries are partitioned by anchor hash. To avoid skew, an entry with a frequent anchor is split
        into one entry per fresh window, partitioned by the hash of the whole window. Entries with no
        fresh windows need no further matching and are spread over ``fallback_buckets``.
        """
        hashes = self.anchor_hashes(entries)
        is_frequent = np.isin(hashes, self.frequent_anchors) & (entries["fresh"] != 0)
        if is_frequent.any():
            shift = np.nonzero(
                (
                    entries["fresh"][is_frequent, None]
                    >> np.arange(self.reach + 1, dtype="u8")
                )
                & _ONE
            )[1]
            source_idx = np.repeat(
                np.arange(len(entries)),
                np.where(is_frequent, np.bitwise_count(entries["fresh"]), 1),
            )
            entries = entries.take(source_idx)
            hashes = hashes[source_idx]
            split_idx = np.flatnonzero(is_frequent[source_idx])
            entries["fresh"][split_idx] = _ONE << shift.astype(np.uint64)
            windows = sliding_window_view(entries["context"], self.min_bytes, axis=1)[
                split_idx, shift
            ]
            hashes[split_idx] = _hash_rows(windows).view(np.int64)
        fallback = fallback_buckets.start + mix64(
            entries["doc_id"] + (entries["offset"] >> 12)
        ).view(np.int64) % len(fallback_buckets)
        return entries, np.where(entries["fresh"] == 0, fallback, hashes % self.buckets)

    def pack(self, entries: np.ndarray) -> bytes:
        """Serialize and compress entries, omitting context bytes that no fresh window covers."""
        raw = entries.view(np.uint8).reshape(len(entries), -1)
        headers = raw[:, : self.entry.fields["context"][1]].T.tobytes()
        return zstandard.compress(headers, 1) + zstandard.compress(
            entries["context"][self._covered(entries)].data, 3
        )

    def unpack(self, block: bytes) -> np.ndarray:
        decompressor = zstandard.ZstdDecompressor().decompressobj()
        header_size = self.entry.fields["context"][1]
        headers = (
            np.frombuffer(decompressor.decompress(block), np.uint8)
            .reshape(header_size, -1)
            .T
        )
        entries = np.zeros(len(headers), self.entry)
        entries.view(np.uint8).reshape(len(entries), -1)[:, :header_size] = headers
        entries["context"][self._covered(entries)] = np.frombuffer(
            zstandard.decompress(decompressor.unused_data), np.uint8
        )
        return entries

    def _covered(self, entries: np.ndarray) -> np.ndarray:
        first_bit, last_bit = _bit_range(entries["fresh"])
        length = np.where(
            entries["fresh"] != 0, last_bit - first_bit + self.min_bytes, 0
        ).astype(np.uint16)
        positions = np.arange(self.reach + self.min_bytes, dtype=np.uint16)
        return positions - first_bit.astype(np.uint16)[:, None] < length[:, None]


def sample_suffixes(
    layout: IndexLayout,
    data: np.ndarray,
    offsets: np.ndarray,
    doc_ids: np.ndarray,
    batch_bytes: int,
) -> Iterator[np.ndarray]:
    """Yield the entries for all windows of the documents in ``data``, in text order, ``batch_bytes`` at a time."""
    for batch_start in range(0, len(data) - layout.min_bytes + 1, batch_bytes):
        text = data[batch_start : batch_start + batch_bytes + layout.min_bytes - 1]
        if len(entries := _sample_chunk(layout, text, offsets - batch_start, doc_ids)):
            yield entries


def sort_suffixes(layout: IndexLayout, entries: np.ndarray) -> None:
    """Sort ``entries`` in place by anchor to form a suffix array."""
    _as_void_view(entries)[:] = _as_void_view(entries).take(
        np.argsort(layout.anchors(entries), kind="stable")
    )


def merge_scan(
    layout: IndexLayout, batch: np.ndarray, levels: Sequence[np.ndarray] = ()
) -> None:
    """Mark duplicate windows in place, both within the suffix array ``batch`` and between it and ``levels``.

    Among equal windows, those with the smallest ``doc_id`` stay fresh, whichever array they are in.
    """
    anchors = layout.anchors(batch)
    starts, lengths = find_runs(anchors)
    distinct_anchors = anchors[starts]
    match_ranges = [(starts, lengths)]
    for level in levels:
        level_anchors = layout.anchors(level)
        first = np.searchsorted(level_anchors, distinct_anchors, "left")
        match_ranges.append(
            (first, np.searchsorted(level_anchors, distinct_anchors, "right") - first)
        )
    match_counts = sum(count for _, count in match_ranges)
    candidate_runs = np.flatnonzero(match_counts > 1)
    arrays = [batch, *levels]
    for chunk in np.split(
        candidate_runs,
        find_runs(np.cumsum(match_counts[candidate_runs]) // _CACHE_CHUNK_SIZE)[0][1:],
    ):
        indices = [
            concat_ranges(first[chunk], count[chunk]) for first, count in match_ranges
        ]
        run_ids = np.concatenate(
            [np.repeat(chunk, count[chunk]) for _, count in match_ranges]
        )
        matches = concat_entries(
            [array.take(idx) for array, idx in zip(arrays, indices)]
        )
        order = np.argsort(run_ids, kind="stable")
        duplicate_bits = np.zeros(len(matches), np.uint64)
        duplicate_bits[order] = _repeated_string_mask(
            layout, matches.take(order), run_ids[order]
        )
        for array, idx, bits in zip(
            arrays,
            indices,
            np.split(duplicate_bits, np.cumsum([len(idx) for idx in indices])),
        ):
            array["fresh"][idx] &= ~bits
            array["repeated"][idx] |= bits


def concat_entries(arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate arrays of entries."""
    return np.concatenate(list(map(_as_void_view, arrays))).view(arrays[0].dtype)


class LeveledSuffixArrays:
    """The suffix arrays of one bucket, largest first, with at most one level per power of two in size."""

    def __init__(self, layout: IndexLayout) -> None:
        self.layout = layout
        self.levels: list[np.ndarray] = []

    def restore(self, level: np.ndarray) -> None:
        """Restore a level from a previous run, keeping the levels sorted by size."""
        self.levels = sorted([*self.levels, level], key=len, reverse=True)

    def fresh_levels(self) -> list[np.ndarray]:
        """Return the levels to persist. Entries with no fresh windows are omitted, as ``pack`` drops their anchors."""
        return [
            _filter_fresh_entries(level)
            for level in self.levels
            if level["fresh"].any()
        ]

    def add(self, batch: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index a batch and return the ``doc_id``, start and end of each newly detected duplicate span.

        Only fresh windows are retained, so duplicates take no extra space.
        """
        sort_suffixes(self.layout, batch)
        merge_scan(self.layout, batch, self.levels)
        spans = [self._take_spans(array) for array in (batch, *self.levels)]
        level = _filter_fresh_entries(batch)
        while (
            self.levels and len(self.levels[-1]).bit_length() <= len(level).bit_length()
        ):
            level = self._merge(_filter_fresh_entries(self.levels.pop()), level)
        if len(level):
            self.restore(level)
        return tuple(np.concatenate(column) for column in zip(*spans))

    def _merge(self, older: np.ndarray, newer: np.ndarray) -> np.ndarray:
        insert_idx = np.searchsorted(
            self.layout.anchors(older), self.layout.anchors(newer)
        )
        return np.insert(_as_void_view(older), insert_idx, _as_void_view(newer)).view(
            older.dtype
        )

    def _take_spans(
        self, entries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return duplicate spans and clear ``repeated``. An entry's windows all overlap, so they form one span."""
        duplicates = entries.compress(entries["repeated"] != 0)
        entries["repeated"] = 0
        first_bit, last_bit = _bit_range(duplicates["repeated"])
        end = (
            duplicates["offset"]
            + last_bit
            + self.layout.min_bytes
            + duplicates["stretch"]
        )
        return duplicates["doc_id"], duplicates["offset"] + first_bit, end


def _sample_chunk(
    layout: IndexLayout, text: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Build the entries for ``text``, which may hold partial documents. Document ``offsets`` are relative to it."""
    window_size = layout.min_bytes
    reach = layout.reach
    chunk_starts = range(0, len(text) - window_size + 1, _CACHE_CHUNK_SIZE)
    anchor_pos = np.concatenate(
        [
            pos
            + _anchor_positions(
                layout, text[pos : pos + _CACHE_CHUNK_SIZE + window_size - 1]
            )
            for pos in chunk_starts
        ]
    )
    start, count = find_runs(anchor_pos)
    anchor_pos = anchor_pos[start].astype(np.int64)
    doc_idx = np.searchsorted(offsets, anchor_pos, "right") - 1
    start, stop = np.maximum(start, offsets[doc_idx]), np.minimum(
        start + count, offsets[doc_idx + 1] - window_size + 1
    )
    start, stop, anchor_pos, doc_idx = (
        values[start < stop] for values in (start, stop, anchor_pos, doc_idx)
    )
    entries = np.zeros(len(anchor_pos), layout.entry)
    entries["doc_id"] = doc_ids[doc_idx]
    entries["offset"] = anchor_pos - reach - offsets[doc_idx]
    entries["fresh"] = ((1 << (stop - start)) - 1) << (start - anchor_pos + reach)
    entries["context"] = sliding_window_view(np.pad(text, reach), reach + window_size)[
        anchor_pos
    ]
    return _collapse_periodic_entries(entries, doc_idx)


def _anchor_positions(layout: IndexLayout, text: np.ndarray) -> np.ndarray:
    """Return the anchor position of each window in ``text``. Ties go to the leftmost candidate."""
    num_candidates = len(text) - layout.anchor_bytes + 1
    words = sliding_uint64_view(text).copy()
    keys = np.zeros(num_candidates, np.uint64)
    for offset in range(0, layout.anchor_bytes, 8):
        keys ^= keys >> np.uint64(29)
        keys += words[offset : offset + num_candidates] & np.uint64(
            (1 << 8 * min(layout.anchor_bytes - offset, 8)) - 1
        )
        keys *= GOLDEN_GAMMA
    keys = keys >> np.uint64(32) << np.uint64(32) | np.arange(
        num_candidates, dtype=np.uint64
    )
    width = 1
    while width <= layout.reach:
        step = min(width, layout.reach + 1 - width)
        keys = np.minimum(keys[:-step], keys[step:])
        width += step
    return keys.astype(np.uint32)


def _collapse_periodic_entries(entries: np.ndarray, doc_idx: np.ndarray) -> np.ndarray:
    """Collapse each run of identical entries into one. Text like ``aaaa...`` would otherwise have one per byte."""
    candidates = np.flatnonzero(
        (entries["fresh"][1:] == entries["fresh"][:-1]) & (doc_idx[1:] == doc_idx[:-1])
    )
    is_run_start = np.ones(len(entries), bool)
    is_run_start[candidates + 1] = (
        entries["context"][candidates] != entries["context"][candidates + 1]
    ).any(axis=1)
    collapsed = entries.compress(is_run_start)
    collapsed["stretch"] = (
        entries["offset"][np.roll(is_run_start, -1)] - collapsed["offset"]
    )
    return collapsed


def _repeated_string_mask(
    layout: IndexLayout, matches: np.ndarray, run_ids: np.ndarray
) -> np.ndarray:
    """Return each entry's bitmask of fresh windows that also occur under a smaller ``doc_id`` in its anchor run."""
    reach, context = layout.reach, matches["context"]
    flanking_bytes = np.hstack([context[:, :reach], context[:, layout.min_bytes :]])
    run_bytes = run_ids.astype(">u4").view(np.uint8).reshape(-1, 4)
    fresh_bits = matches["fresh"].copy()
    doc_ids = matches["doc_id"].copy()
    duplicate_bits = np.zeros(len(matches), np.uint64)
    for shift in range(reach + 1):
        bit = _ONE << np.uint64(shift)
        candidates = np.flatnonzero(fresh_bits & bit)
        lengths = find_runs(run_ids[candidates])[1]
        candidates = candidates[np.repeat(lengths > 1, lengths)]
        window_keys = _as_strings(
            np.hstack(
                [
                    run_bytes[candidates],
                    flanking_bytes[candidates, shift : shift + reach],
                ]
            )
        )
        order = np.argsort(window_keys, kind="stable")
        starts, lengths = find_runs(window_keys[order])
        candidates = candidates[order]
        candidate_doc_ids = doc_ids[candidates]
        duplicate_bits[
            candidates[
                candidate_doc_ids
                > np.repeat(np.minimum.reduceat(candidate_doc_ids, starts), lengths)
            ]
        ] |= bit
    return duplicate_bits


def _bit_range(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of the lowest and highest set bits."""
    return (
        np.frexp((bits & (~bits + _ONE)).astype(float))[1] - 1,
        np.frexp(bits.astype(float))[1] - 1,
    )


def _filter_fresh_entries(entries: np.ndarray) -> np.ndarray:
    return entries.compress(entries["fresh"] != 0)


def _as_void_view(entries: np.ndarray) -> np.ndarray:
    """Return a view that NumPy copies entry by entry, which is several times faster than field by field."""
    return entries.view(f"V{entries.itemsize}")


def _as_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    num_rows, width = rows.shape
    return hash_spans(
        rows.ravel(), np.arange(num_rows) * width, np.full(num_rows, width)
    )
