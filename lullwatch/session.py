"""Spark session setup and helpers for storing intermediate data in a shared directory."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from lullwatch.sources.folders import Folder

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.scheduler.mode": "FAIR",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streams rebuild the same plans every micro-batch. These three settings reduce that cost and reuse generated code.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Spark's defaults for these assume large tasks and a remote file system.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.buffer.pageSize": "2m",
    # On a local disk, the default manager spawns several shell commands per checkpoint file.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# Larger backlogs are split into multiple micro-batches to limit how much data is cached or reprocessed.
MICRO_BATCH_BYTES = 512 << 30

_UNKNOWN_SIZE = 2**63 - 1
_TYPICAL_ROW_BYTES = 32


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which affect performance but not results."""
    builder = SparkSession.builder.appName("lullwatch").config(map=RECOMMENDED_SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if _is_local(master) else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder. A cluster without it is refused,
    because files on one machine's disk would be lost with that machine.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not _is_local(sc.master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lullwatch-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if provided, otherwise a unique path under the shared directory."""
    return (
        out_dir or f"{get_shared_dir(spark).rstrip('/')}/lullwatch-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table in the shared directory. The table is deleted on application exit.

    Like a checkpoint, it truncates lineage and survives executor loss. It also supports column pruning and
    gives the optimizer accurate size statistics, whereas estimates are squared on each iteration of a loop.
    """
    spark = rows.sparkSession
    path = Folder(spark, get_shared_dir(spark)).temporary_child(rows.write.parquet)
    return spark.read.schema(rows.schema).parquet(path)


def cut_and_measure(rows: DataFrame, /, **measures: Column) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and return the result with the aggregates in ``measures`` evaluated over it."""
    materialized_df = materialize(rows)
    return materialized_df, dict(
        zip(measures, materialized_df.agg(*measures.values()).first())
    )


def materialize_partitions(rows: DataFrame, partition_id: Column) -> list[DataFrame]:
    """Materialize ``rows`` and return one DataFrame per ``partition_id`` value, in ascending order."""
    spark = rows.sparkSession
    writer = rows.withColumn("part", partition_id).write.partitionBy("part")
    folder = Folder(
        spark, Folder(spark, get_shared_dir(spark)).temporary_child(writer.parquet)
    )
    partition_names = sorted(
        folder.names(), key=lambda name: int(name.removeprefix("part="))
    )
    return [folder.read([name], rows.schema) for name in partition_names]


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` and delete the table on context exit, so long-running jobs do not accumulate files."""
    folder = Folder(rows.sparkSession, get_shared_dir(rows.sparkSession))
    name = f"staged-{uuid.uuid4().hex}"
    folder.commit(name, rows.write.parquet, retirable=True)
    try:
        yield folder.read([name], rows.schema)
    finally:
        folder.retire(name)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions and unpersist on context exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def compute_observed_metric(rows: DataFrame, name: str) -> object:
    """Evaluate ``rows`` and return the metric collected by ``observe(name, ...)``.

    Returns None if the observation is pruned from the final plan, e.g. when Spark finds a downstream join is empty.
    """
    count_df = rows.groupBy().count()
    count_df.collect()
    metric_option = count_df._jdf.queryExecution().observedMetrics().get(name)
    return metric_option.get().get(0) if metric_option.isDefined() else None


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on context exit."""
    original_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, original_value)


def materialize_and_clean_shuffles(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and delete its shuffle files immediately instead of waiting for garbage collection."""
    with setting(
        rows.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        return materialize(rows)


def input_bytes(rows: DataFrame) -> int:
    """Estimate the input size of ``rows`` in bytes. Runs a count only if a source has no size statistics."""
    scans = rows._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = sum(
        int(str(scans.apply(i).computeStats().sizeInBytes()))
        for i in range(scans.size())
    )
    return (
        total_bytes
        if total_bytes < _UNKNOWN_SIZE
        else rows.count() * _TYPICAL_ROW_BYTES
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes. It is negative where broadcasts are turned off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """``spark.sql.shuffle.partitions``, or the number that adaptive execution starts from in its place."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def _is_local(master: str) -> bool:
    return master.partition("[")[0] == "local"
