"""Near-duplicate detection using LSH banding of DartMinHash signatures, verified against the full texts.

Documents whose signatures match in a band share a *bucket*. Candidate pairs are never materialized.
A bucket's members are grouped into one task, which compares them exactly and emits one edge per document.

A bucket too large for one task is handled in two passes. First it is split into blocks, each of which
also includes the bucket's representative (its smallest ``doc_id``); this links a large cluster of near
duplicates in linear time. If several classes remain in the bucket, blocks are then compared pairwise to
cover every two members of different classes. Buckets are never capped, so no link between candidates is lost.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lullwatch.llm.arrays import (
    rows_to_binary,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from lullwatch.llm.components import connected_components
from lullwatch.llm.dart_minhash import WEIGHTINGS, extract_shingles, compute_signatures
from lullwatch.llm.frames import quoted_columns, text_or_empty
from lullwatch.operators.joins import join_salted, salted_join_by_weight
from lullwatch.session import (
    cut_and_measure,
    materialize_and_clean_shuffles,
    materialize,
)

# Target text size per block. A fixed overhead per document also bounds the number of documents in a block.
BLOCK_BYTES = 1 << 20
_DOCUMENT_OVERHEAD_BYTES = 1000
# Skip pairs whose signature agreement is more than this many standard errors below the threshold.
_PREFILTER_STD_ERRORS = 5


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are linked if the weighted Jaccard similarity of their word shingles is at least ``threshold``.

    ``weighting`` is a key of ``WEIGHTINGS``. The default, 1 + ln(count), prevents a frequently repeated
    line from outweighing the rest of a text. With the default bands, the false negative rate is 1 in
    17,000 at similarity 0.8, and 1 in four million at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    weighting: str = "log"
    bands: int = 32
    band_size: int = 6

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_size) < 1
        ):
            raise ValueError("the threshold must be in (0, 1], and all sizes positive")
        if self.weighting not in WEIGHTINGS:
            raise ValueError(f"weighting must be one of {sorted(WEIGHTINGS)}")


def near_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``class_id``, the smallest id in its connected component.

    Null, empty and blank texts form one class. Rows with the same ``doc_id`` are treated as duplicates,
    and rows with a null ``doc_id`` are dropped. Other columns are ignored.
    """
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    signatures = materialize(_compute_text_signatures(texts, config))
    unique_docs = materialize_and_clean_shuffles(
        signatures.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in ("load", "signature")),
        )
    )
    members = materialize_and_clean_shuffles(_bucket_members(unique_docs, config))
    candidates = materialize_and_clean_shuffles(
        unique_docs.select("doc_id", "signature")
        .join(members, "doc_id", "left_semi")
        .join(texts, "doc_id")
    )

    components = connected_components(
        _links(_pair_with_bucket_representatives(members), candidates, config)
    )
    block_pairs, metrics = cut_and_measure(
        _pair_blocks_across_classes(members, components), rows=F.count("*")
    )
    if metrics["rows"]:
        components = connected_components(
            _links(block_pairs, candidates, config).union(components)
        )

    classes = _with_class(unique_docs, components).select(
        "digest", "copies", "class_id"
    )
    classified = salted_join_by_weight(
        signatures.select("doc_id", "digest"), classes, ["digest"], "copies"
    )
    return classified.groupBy("doc_id").agg(F.min("class_id").alias("class_id"))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate by ``near_duplicate_classes``, keeping each class's row with the smallest ``doc_id`` unchanged."""
    canonical_ids = (
        near_duplicate_classes(docs, config)
        .filter(F.col("doc_id") == F.col("class_id"))
        .select("doc_id")
    )
    return (
        docs.join(canonical_ids, "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
        .select(*quoted_columns(docs))
    )


def _compute_text_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    @F.arrow_udf("binary")
    def signature(texts: pa.Array) -> pa.Array:
        num_hashes = config.bands * config.band_size
        return rows_to_binary(
            compute_signatures(
                texts, config.shingle_words, config.weighting, num_hashes
            )
        )

    return texts.select(
        "doc_id",
        F.unhex(F.sha2("text", 256)).alias("digest"),
        (F.octet_length("text") + _DOCUMENT_OVERHEAD_BYTES).alias("load"),
        signature("text").alias("signature"),
    )


def _bucket_members(unique_docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one row per document and LSH bucket, excluding singleton buckets.

    Each row includes the bucket's representative (``first``) and block count (``blocks``).
    """
    band_bytes = 2 * config.band_size
    band_starts = range(1, config.bands * band_bytes, band_bytes)
    bucket_keys = [
        F.xxhash64(F.lit(start), F.substring("signature", start, band_bytes))
        for start in band_starts
    ]
    banded = unique_docs.select(
        "doc_id", "load", F.explode(F.array(*bucket_keys)).alias("bucket")
    )
    bucket_stats = banded.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.min("doc_id").alias("first"),
        _num_blocks(F.sum("load")).alias("blocks"),
    )
    return salted_join_by_weight(
        banded,
        materialize_and_clean_shuffles(bucket_stats.filter(F.col("size") > 1)),
        ["bucket"],
        "size",
    )


def _pair_with_bucket_representatives(members: DataFrame) -> DataFrame:
    """Group each document with each distinct representative of its buckets, splitting large buckets into blocks."""
    representative_pairs = (
        members.filter(F.col("doc_id") != F.col("first"))
        .groupBy("first", "doc_id")
        .agg(F.min("blocks").alias("fewest"), F.max("blocks").alias("most"))
    )
    # Block 0 keeps small buckets intact, so a document in both small and large buckets must go there.
    block = F.when(F.col("fewest") == 1, 0).otherwise(
        1 + F.pmod(F.xxhash64("doc_id"), F.col("most"))
    )
    group_key = F.xxhash64("first", block).alias("meeting")
    assignments = representative_pairs.select(
        group_key, F.explode(F.array("doc_id", "first")).alias("doc_id")
    ).distinct()
    return assignments.withColumn("class_id", F.col("doc_id"))


def _pair_blocks_across_classes(members: DataFrame, components: DataFrame) -> DataFrame:
    """Build a comparison group per block pair in each large bucket, skipping pairs within its largest class."""
    large_bucket_members = materialize(
        _with_class(members.filter(F.col("blocks") > 1), components)
    )
    class_stats = large_bucket_members.groupBy("bucket", "class_id").agg(
        F.sum("load").alias("load"), F.max("size").alias("size")
    )
    bucket_stats = class_stats.groupBy("bucket").agg(
        F.max("size").alias("size"),
        F.max(F.struct("load", "class_id"))["class_id"].alias("main_class"),
        _num_blocks(F.max("load")).alias("main_blocks"),
        _num_blocks(F.sum("load") - F.max("load")).alias("other_blocks"),
    )
    multiclass_members = salted_join_by_weight(
        large_bucket_members.drop("size"),
        materialize(bucket_stats.filter("other_blocks > 0")),
        ["bucket"],
        "size",
    )

    in_main_class = F.col("class_id") == F.col("main_class")
    main_blocks = F.col("main_blocks")
    other_blocks = F.col("other_blocks")
    block = F.when(
        in_main_class, other_blocks + F.pmod(F.xxhash64("doc_id"), main_blocks)
    ).otherwise(F.pmod(F.xxhash64("doc_id"), other_blocks))
    partner_blocks = F.sequence(
        F.lit(0).cast("long"),
        F.when(in_main_class, other_blocks).otherwise(other_blocks + main_blocks) - 1,
    )
    group_key = F.xxhash64(
        "bucket", F.least(block, "partner"), F.greatest(block, "partner")
    ).alias("meeting")
    return multiclass_members.withColumn("partner", F.explode(partner_blocks)).select(
        group_key, "doc_id", "class_id"
    )


def _num_blocks(size_bytes: Column) -> Column:
    return F.ceil(size_bytes / BLOCK_BYTES)


def _with_class(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.toDF("doc_id", "class_id"), "doc_id", "left")
    return joined.withColumn("class_id", F.coalesce("class_id", "doc_id"))


def _links(
    assignments: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    groups = join_salted(assignments, candidates, ["doc_id"]).groupBy("meeting")
    return materialize_and_clean_shuffles(
        groups.applyInArrow(
            lambda rows: _link_similar_candidates(rows, config), "node long, root long"
        )
    )


def _link_similar_candidates(group: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return edges between the classes of similar documents in one group, skipping pairs already connected."""
    num_docs, threshold = len(group), config.threshold
    signatures = (
        flatten_bytes(group["signature"].combine_chunks())[0]
        .view("<u2")
        .reshape(num_docs, -1)
    )
    num_hashes = signatures.shape[1]
    min_matches = (
        num_hashes * threshold
        - _PREFILTER_STD_ERRORS * (num_hashes * threshold * (1 - threshold)) ** 0.5
    )

    text_idx, shingle_ids, weights = extract_shingles(
        group["text"].combine_chunks(), config.shingle_words, config.weighting
    )
    vocabulary, shingle_ids = np.unique(shingle_ids, return_inverse=True)
    lengths = np.bincount(text_idx)
    total_weights = np.bincount(text_idx, weights)
    offsets = lengths_to_offsets(lengths)
    dense_weights = np.zeros(len(vocabulary))

    initial_labels = group["class_id"].to_numpy()
    labels = initial_labels.copy()
    for i in range(num_docs - 1):
        candidates = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
        candidates = candidates[
            (signatures[candidates] == signatures[i]).sum(axis=1, dtype=np.int32)
            >= min_matches
        ]
        if not len(candidates):
            continue
        doc_slice = slice(offsets[i], offsets[i + 1])
        candidate_ranges = concat_ranges(offsets[candidates], lengths[candidates])
        dense_weights[shingle_ids[doc_slice]] = weights[doc_slice]
        overlaps = np.minimum(
            dense_weights[shingle_ids[candidate_ranges]], weights[candidate_ranges]
        )
        dense_weights[shingle_ids[doc_slice]] = 0
        intersection = np.add.reduceat(
            overlaps, lengths_to_offsets(lengths[candidates])[:-1]
        )
        similar = candidates[
            intersection + 1e-9
            >= threshold * (total_weights[i] + total_weights[candidates] - intersection)
        ]
        if len(similar):
            labels_to_merge = np.append(labels[similar], labels[i])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    edges = np.unique(
        np.column_stack([initial_labels, labels])[initial_labels != labels], axis=0
    )
    return pa.table({"node": edges[:, 0], "root": edges[:, 1]})
