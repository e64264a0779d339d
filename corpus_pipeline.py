"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. Every stage
except the last preserves the ``documents`` schema. Null and empty texts are processed like any
other text, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lullwatch.llm import mixing, near_duplicates, packing, suffix_dedup, toxicity
from lullwatch.llm.queries import SEQUENCE_TOKENS, plan_mix, severity_model
from lullwatch.llm.tables import read_corpus_table
from lullwatch.session import materialize_and_clean_shuffles


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled documents in ``sf_dir``."""
    return toxicity.drop_toxic(docs, severity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates. Texts with no words form one cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def strip_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in earlier documents, drop documents this leaves empty, and recompute ``n_chars``."""
    return suffix_dedup.deduplicate_substrings(docs).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Repeated documents keep their ``doc_id``."""
    _, rates = plan_mix(docs)
    return mixing.resample_sources(docs, rates)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return each chunk with its token IDs, sequence ID and offset."""
    chunks_df = packing.tokenize_and_split(docs, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    packed_df = packing.pack_pieces(chunks_df, SEQUENCE_TOKENS)
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("suffix_dedup", strip_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_shuffles(stage(spark, docs, sf_dir))
    return docs
