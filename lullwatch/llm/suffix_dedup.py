"""Exact substring deduplication across documents, using LSM-style levels of suffix arrays.

A suffix array is built map-side for each batch of text, partitioned into buckets and shuffled.
Each bucket's task merge-scans incoming batches against its existing levels and merges levels of
equal size, so each entry is moved only a logarithmic number of times.

Memory is bounded by the batch and bucket sizes, regardless of corpus content:

- Duplicates within a batch are resolved before the shuffle, and levels store no duplicates.
- Substrings frequent enough to skew a bucket are spread across all buckets.
- Each shuffle splits a batch at most ``FAN_OUT`` ways. Larger bucket counts use multiple shuffle
  stages, so blocks stay large enough to compress.

An entry's bucket depends on the rest of its batch. Every task therefore sorts its input first, so
that a retry after executor loss produces identical blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lullwatch.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    release_memory_after,
    find_runs,
)
from lullwatch.llm.frames import (
    quoted_columns,
    shuffle_partitions,
    unused_column_name,
    unit_hash,
    utf8,
)
from lullwatch.llm.suffix_arrays import (
    LeveledSuffixArrays,
    IndexLayout,
    concat_entries,
    merge_scan,
    sample_suffixes,
    sort_suffixes,
)
from lullwatch.session import materialize_and_clean_shuffles
from lullwatch.sources.folders import Folder

BATCH_BYTES = 4 << 20
BATCH_ENTRIES = 100_000
BUCKET_BYTES = 7 << 20
FAN_OUT = 256
# Anchors with more entries than this are frequent. This only affects partitioning, never which duplicates are found.
FREQUENT_ENTRIES = 20_000
MAX_FREQUENT_ANCHORS = 1_000_000
_SAMPLED_ENTRIES = 20
_MAX_TASKS = 10_000

_BLOCKS_SCHEMA = "bucket long, stored boolean, block binary"
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_SCAN_RESULT_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "block": pa.binary(),
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


@dataclass(frozen=True)
class SuffixIndex:
    """A substring index of all documents added so far. ``levels`` has one row per bucket and level."""

    layout: IndexLayout
    levels: DataFrame | None = None

    @classmethod
    def sized_for(
        cls, docs: DataFrame, min_bytes: int = 50, growth: float = 1.0
    ) -> SuffixIndex:
        """Create an empty index sized for ``growth`` times the text in ``docs``, assuming a similar distribution."""
        if not 1 <= min_bytes <= 10_000:
            raise ValueError("min_bytes must be between 1 and 10,000")
        expected_bytes = growth * (
            docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        )
        layout = IndexLayout(
            min_bytes, max(math.ceil(expected_bytes / BUCKET_BYTES), 1)
        )
        if layout.buckets == 1:
            return cls(layout)
        return cls(
            IndexLayout(
                min_bytes, layout.buckets, _frequent_anchors(docs, layout, growth)
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SuffixIndex:
        """Load an index that ``save`` wrote to ``path``."""
        metadata = Folder(spark, path).read_json("_layout.json")
        layout = IndexLayout(
            metadata["min_bytes"],
            metadata["buckets"],
            np.array(metadata["frequent_anchors"], np.int64),
        )
        return cls(layout, spark.read.parquet(path))

    def save(self, path: str) -> None:
        """Write the index to the new directory ``path``. Documents must have been added first."""
        self.levels.write.parquet(path)
        metadata = vars(self.layout) | {
            "frequent_anchors": self.layout.frequent_anchors.tolist()
        }
        Folder(self.levels.sparkSession, path).write_json("_layout.json", metadata)

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``spans`` for substrings that a smaller ``doc_id`` in ``docs`` or the index contains.

        Spans are unordered byte ranges and may overlap. If ``docs`` has smaller ids than the index,
        the result can include previously indexed documents.
        """
        return materialize_and_clean_shuffles(
            _spans_by_document(self._findings(docs, keep_levels=False))
        )

    def add(self, docs: DataFrame) -> tuple[DataFrame, SuffixIndex]:
        """Return the result of ``scan`` and a new index that includes ``docs``, without rereading indexed text."""
        scan_results = materialize_and_clean_shuffles(
            self._findings(docs, keep_levels=True)
        )
        levels = scan_results.filter(F.col("bucket").isNotNull()).select(
            "bucket", "block"
        )
        return _spans_by_document(scan_results), SuffixIndex(self.layout, levels)

    def _findings(self, docs: DataFrame, keep_levels: bool) -> DataFrame:
        layout = self.layout
        # Each shuffle stage routes entries to bucket groups; its width is the number of buckets per group.
        widths = [1]
        while widths[0] * FAN_OUT < layout.buckets:
            widths.insert(0, widths[0] * FAN_OUT)
        texts = _select_text_bytes(docs).sortWithinPartitions("doc_id", "text")
        blocks = texts.mapInArrow(
            lambda rows: _partition_batches(layout, _entries(layout, rows), widths[0]),
            _BLOCKS_SCHEMA,
        )
        for prev_width, width in pairwise(widths):
            blocks = _repartition_by_bucket(layout, blocks, prev_width).mapInArrow(
                partial(_repartition_blocks, layout, width), _BLOCKS_SCHEMA
            )
        if self.levels is not None:
            blocks = blocks.unionByName(self.levels.withColumn("stored", F.lit(True)))
        return _repartition_by_bucket(layout, blocks, 1).mapInArrow(
            lambda rows: release_memory_after(_scan_buckets(layout, rows, keep_levels)),
            "bucket long, block binary, doc_id long, start long, end long",
        )


def remove_duplicate_spans(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-byte substring that also occurs under a smaller ``doc_id``.

    Text is compared as UTF-8 bytes, with null treated as empty. Matches never cross document boundaries
    and are computed on the original input, so the first document containing a passage keeps every
    occurrence of it. See ``remove_spans`` for the output columns.
    """
    return remove_spans(docs, SuffixIndex.sized_for(docs, min_bytes).scan(docs))


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add or replace ``kept``, the bytes outside ``spans``, and ``removed``, the merged ranges they cover.

    All rows are returned. Rows that share a ``doc_id`` are treated as duplicates and have the same
    ranges removed. Nothing is removed from rows with a null ``doc_id``.
    """
    result_col = unused_column_name(docs, "cut")
    output_cols = {name: F.col(result_col)[name] for name in ("kept", "removed")}
    return (
        _with_spans_removed(docs, spans, result_col, whole_characters=False)
        .withColumns(output_cols)
        .drop(result_col)
    )


def deduplicate_substrings(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove the spans found by ``remove_duplicate_spans`` from ``text``, respecting character boundaries.

    Documents whose text is entirely removed are dropped. Null and empty texts, and all other columns, are unchanged.
    """
    result_col = unused_column_name(docs, "cut")
    remaining_bytes = F.col(result_col)["kept"]
    removed_spans = F.col(result_col)["removed"]
    return (
        _with_spans_removed(
            docs,
            SuffixIndex.sized_for(docs, min_bytes).scan(docs),
            result_col,
            whole_characters=True,
        )
        .filter((F.length(remaining_bytes) > 0) | (F.size(removed_spans) == 0))
        .withColumn(
            "text", F.when(F.col("text").isNotNull(), remaining_bytes.cast("string"))
        )
        .select(*quoted_columns(docs))
    )


def _with_spans_removed(
    docs: DataFrame, spans: DataFrame, name: str, whole_characters: bool
) -> DataFrame:
    """Add a struct column ``name`` with the ``kept`` bytes and ``removed`` ranges.

    With ``whole_characters``, a character is removed only if the spans cover all its bytes.
    """

    @F.arrow_udf(f"kept binary, removed {_SPANS_TYPE}")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return _remove_byte_ranges(texts, spans, whole_characters)

    joined_df = docs.join(
        spans.withColumnRenamed("spans", name).hint("merge"), "doc_id", "left"
    )
    # Spark would evaluate a deterministic UDF twice: once for a filter on its result and once for the projection.
    return joined_df.withColumn(
        name, remove_spans_udf.asNondeterministic()(utf8(), name)
    )


def _select_text_bytes(docs: DataFrame) -> DataFrame:
    return docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), utf8().alias("text")
    )


def _repartition_by_bucket(
    layout: IndexLayout, blocks: DataFrame, width: int
) -> DataFrame:
    """Distribute buckets evenly across tasks. A block for a group of ``width`` buckets may go to any of their tasks."""
    buckets_per_task = math.ceil(
        layout.buckets / max(_MAX_TASKS, shuffle_partitions(blocks))
    )
    first_bucket = F.col("bucket") * width
    bucket = first_bucket + F.pmod(
        F.xxhash64("block"), F.least(F.lit(width), layout.buckets - first_bucket)
    )
    partitioned_df = blocks.repartitionById(
        math.ceil(layout.buckets / buckets_per_task),
        F.floor(bucket / buckets_per_task).cast("int"),
    )
    return partitioned_df.sortWithinPartitions("bucket", F.desc("stored"), "block")


def _spans_by_document(scan_results: DataFrame) -> DataFrame:
    """Collect spans per document. There is at most one span per byte, so list size is linear in text size."""
    spans = scan_results.filter(F.col("doc_id").isNotNull()).repartition("doc_id")
    return spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )


def _frequent_anchors(
    docs: DataFrame, layout: IndexLayout, growth: float
) -> np.ndarray:
    """Return the hashes of frequent anchors, estimated from a sample of the documents."""
    sample_fraction = min(growth * _SAMPLED_ENTRIES / FREQUENT_ENTRIES, 1.0)

    def count_anchors(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in _entries(layout, rows):
            yield pa.record_batch(
                list(np.unique(layout.anchor_hashes(entries), return_counts=True)),
                ["anchor", "n"],
            )

    counts_df = (
        _select_text_bytes(docs)
        .filter(unit_hash("doc_id") < sample_fraction)
        .mapInArrow(count_anchors, "anchor long, n long")
    )
    frequent_df = (
        counts_df.groupBy("anchor")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") * growth / sample_fraction > FREQUENT_ENTRIES)
    )
    return (
        frequent_df.orderBy(F.desc("n"), "anchor")
        .limit(MAX_FREQUENT_ANCHORS)
        .toArrow()["anchor"]
        .to_numpy()
    )


def _entries(
    layout: IndexLayout, rows: Iterable[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for batch in rows:
        yield from sample_suffixes(
            layout,
            *flatten_bytes(batch["text"]),
            batch["doc_id"].to_numpy(),
            BATCH_BYTES,
        )


def _partition_batches(
    layout: IndexLayout, batches: Iterable[np.ndarray], width: int, first: int = 0
) -> Iterator[pa.RecordBatch]:
    """Sort each batch, mark duplicates within it, and emit one block per ``width`` buckets, starting at ``first``."""
    for entries in batches:
        sort_suffixes(layout, entries)
        merge_scan(layout, entries)
        entries, buckets = layout.route(
            entries, range(first, min(first + width * FAN_OUT, layout.buckets))
        )
        groups = buckets // width
        order = np.argsort((groups % FAN_OUT).astype(np.uint16), kind="stable")
        starts, _ = find_runs(groups[order])
        blocks = [
            layout.pack(entries.take(indices))
            for indices in np.split(order, starts[1:])
        ]
        yield pa.record_batch(
            [groups[order[starts]], [False] * len(blocks), blocks],
            ["bucket", "stored", "block"],
        )


def _repartition_blocks(
    layout: IndexLayout, width: int, rows: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for group, blocks in _blocks_by_bucket(rows):
        yield from _partition_batches(
            layout, _unpack_blocks(layout, blocks), width, group * width * FAN_OUT
        )


def _scan_buckets(
    layout: IndexLayout, rows: Iterable[pa.RecordBatch], keep_levels: bool
) -> Iterator[pa.RecordBatch]:
    for bucket, blocks in _blocks_by_bucket(rows):
        suffix_arrays = LeveledSuffixArrays(layout)
        for is_stored, block_group in groupby(blocks, itemgetter(1)):
            if is_stored:
                for _, _, block in block_group:
                    suffix_arrays.restore(layout.unpack(block))
            else:
                for entries in _unpack_blocks(layout, block_group):
                    doc_id, start, end = suffix_arrays.add(entries)
                    yield _build_result_batch(
                        len(doc_id), doc_id=doc_id, start=start, end=end
                    )
        if keep_levels:
            for level in suffix_arrays.fresh_levels():
                yield _build_result_batch(
                    1, bucket=[bucket], block=[layout.pack(level)]
                )


def _blocks_by_bucket(
    rows: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[tuple]]]:
    blocks = (
        tuple(value.as_py() for value in row)
        for batch in rows
        for row in zip(*batch.columns)
    )
    return groupby(blocks, itemgetter(0))


def _unpack_blocks(
    layout: IndexLayout, blocks: Iterable[tuple]
) -> Iterator[np.ndarray]:
    """Unpack blocks into batches of about ``BATCH_ENTRIES`` entries."""
    buffer, num_entries = [], 0
    for _, _, block in blocks:
        buffer.append(layout.unpack(block))
        num_entries += len(buffer[-1])
        if num_entries >= BATCH_ENTRIES:
            batch = concat_entries(buffer)
            buffer = []
            num_entries = 0
            yield batch
    if buffer:
        yield concat_entries(buffer)


def _build_result_batch(count: int, **columns: Iterable) -> pa.RecordBatch:
    """Build a record batch of either levels or spans, filling the unused columns with nulls."""
    arrays = [
        (
            pa.array(columns[f.name], f.type)
            if f.name in columns
            else pa.nulls(count, f.type)
        )
        for f in _SCAN_RESULT_SCHEMA
    ]
    return pa.record_batch(arrays, schema=_SCAN_RESULT_SCHEMA)


def _remove_byte_ranges(
    texts: pa.Array, spans: pa.Array, whole_characters: bool
) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    doc_idx, flat_spans = spans.value_parent_indices().to_numpy(), spans.flatten()
    starts, ends = (
        np.minimum(offsets[doc_idx] + bound.to_numpy(), offsets[doc_idx + 1])
        for bound in flat_spans.flatten()
    )
    order = np.lexsort((starts, doc_idx))
    doc_idx, starts, ends = (
        doc_idx[order],
        starts[order],
        np.maximum.accumulate(ends[order]),
    )
    is_range_start = np.ones(len(doc_idx), bool)
    is_range_start[1:] = (starts[1:] > ends[:-1]) | (doc_idx[1:] != doc_idx[:-1])
    doc_idx, starts, ends = (
        doc_idx[is_range_start],
        starts[is_range_start],
        ends[np.roll(is_range_start, -1)],
    )
    # Shrink ranges to character boundaries. A UTF-8 character has at most three continuation bytes (10xxxxxx).
    for _ in range(3 if whole_characters and len(data) else 0):
        starts = starts + (data.take(starts, mode="clip") >> 6 == 2)
        ends = ends - (
            (ends < offsets[doc_idx + 1]) & (data.take(ends, mode="clip") >> 6 == 2)
        )
    doc_idx, starts, ends = (
        values[starts < ends] for values in (doc_idx, starts, ends)
    )

    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    remaining_bytes = data[
        np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    ]
    span_offsets = np.searchsorted(doc_idx, np.arange(len(offsets)))
    remaining_offsets = offsets - lengths_to_offsets(ends - starts)[span_offsets]
    remaining_bytes = pa.Array.from_buffers(
        pa.large_binary(),
        len(texts),
        [None, pa.py_buffer(remaining_offsets), pa.py_buffer(remaining_bytes)],
    )
    removed_spans = pa.StructArray.from_arrays(
        [starts - offsets[doc_idx], ends - offsets[doc_idx]], ["start", "end"]
    )
    return pa.StructArray.from_arrays(
        [
            remaining_bytes.cast(pa.binary()),
            pa.ListArray.from_arrays(span_offsets, removed_spans),
        ],
        ["kept", "removed"],
    )
