"""Predefined jobs that run each operator with production settings on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lullwatch.llm import (
    mixing,
    near_duplicates,
    neighbours,
    packing,
    sharding,
    suffix_dedup,
    toxicity,
    url_filter,
    warc,
)
from lullwatch.llm.frames import utf8
from lullwatch.llm.tables import read_corpus_table
from lullwatch.llm.url_filter import Rule
from lullwatch.session import materialize, get_shared_dir
from lullwatch.sources.folders import Folder

NUM_SHARDS = 24
SEQUENCE_TOKENS = 2048
SOURCE_WEIGHTS = (5, 2, 1)
NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20
URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
_ID_BYTES = 8


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and a ``keep`` flag marking the cluster's representative."""
    clusters = near_duplicates.near_duplicate_classes(
        read_corpus_table(spark, data_dir, "documents")
    )
    return clusters.withColumn("keep", F.col("doc_id") == F.col("class_id"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum.

    ``law`` is always ``rows``, meaning shards are balanced by row count. Adding a shard reassigns
    all rows, so ``grown_shard`` is null.
    """
    return sharding.assign_shards(
        read_corpus_table(spark, data_dir, "documents"), NUM_SHARDS
    ).select(
        "doc_id",
        (F.length(utf8()).cast("long") + _ID_BYTES).alias("size"),
        F.crc32(utf8()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to models trained on the URLs the rules match."""
    classified_df = url_filter.classify_urls(
        read_corpus_table(spark, data_dir, "pages"), URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "score", "block_probability"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled word count per document, including repeats, with its source's size and target.

    Rows with a duplicate or null ``doc_id`` are reported separately.
    """
    sized_df, rates = plan_mix(read_corpus_table(spark, data_dir, "documents"))
    sampled_totals = (
        mixing.resample_sources(sized_df, rates)
        .groupBy("row")
        .agg(F.sum("size").alias("taken"), F.count("*").alias("copies"))
    )
    report = (
        mixing.with_rates(sized_df, rates, "plan")
        .join(sampled_totals, "row", "left")
        .fillna(0, ["taken", "copies"])
    )
    return report.select(
        "doc_id", "size", "plan.source_size", "plan.target", "taken", "copies"
    )


def plan_mix(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the word count (``size``) of each ``row``, and the sampling rates and seeds for ``SOURCE_WEIGHTS``."""
    row_id = F.monotonically_increasing_id().alias("row")
    sized_df = materialize(
        docs.select(row_id, "doc_id", "source", mixing.word_count().alias("size"))
    )
    rates = mixing.source_rates(
        sized_df, F.col("size"), mixing.cyclic_source_weights(sized_df, SOURCE_WEIGHTS)
    )
    return sized_df, mixing.choose_seeds(sized_df, F.col("size"), rates)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many bytes of each document duplicate an earlier one, and a digest of the remaining bytes."""
    num_bytes = F.length(utf8()).cast("long")
    return suffix_dedup.remove_duplicate_spans(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with ``severity_model`` and return its expected severity, grade and toxicity flag."""
    scored_df = toxicity.score_severity(
        read_corpus_table(spark, data_dir, "documents"), severity_model(spark, data_dir)
    )
    is_toxic = (F.col("grade") > 0).alias("toxic")
    return scored_df.select(
        "doc_id", is_toxic, "expected_severity", "grade", "toxic_probability"
    )


def severity_model(spark: SparkSession, data_dir: str) -> toxicity.SeverityModel:
    """Train a model on ``labels`` with three grades: non-toxic, toxic, and both toxic and low quality."""
    is_low_quality = F.col("quality").eqNullSafe(0).cast("int")
    grade = F.when(F.col("toxic") == 0, 0).when(F.col("toxic") == 1, 1 + is_low_quality)
    labels = read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", grade.alias("grade")
    )
    return toxicity.fit_severity(
        read_corpus_table(spark, data_dir, "documents"), labels, grades=3
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC to the shared directory, read them back, and return each page's record metadata."""
    pages = read_corpus_table(spark, data_dir, "pages")
    path = Folder(spark, get_shared_dir(spark)).temporary_child(
        lambda path: warc.write_warc(pages, path)
    )
    page_id = F.col("headers")["page-id"].try_cast("long")
    records = warc.read_warc(spark, path).select(
        "record_type",
        "record_id",
        "refers_to",
        page_id.alias("page_id"),
        page_id.alias("owner"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    resolved_df = warc.resolve_revisits(
        materialize(records), ["owner", "payload_bytes", "payload_digest"]
    )
    referenced_page_id = F.when(F.col("record_type") == "revisit", F.col("owner"))
    return resolved_df.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        referenced_page_id.alias("refers_to"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest neighbours by inner product of each embedding whose id is divisible by ``QUERY_STRIDE``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), NUM_NEIGHBOURS
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset of each document piece, with a checksum of its token ids."""
    pieces = packing.tokenize_and_split(
        read_corpus_table(spark, data_dir, "documents"), SEQUENCE_TOKENS
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
