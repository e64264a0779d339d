"""Replay a stored log through a streaming job in arrival order, processing new files incrementally.

Event-time jobs require ordered micro-batches, but rows within a batch can be in any order. New files
that fit in one micro-batch are therefore streamed in place. A larger backlog is split into time
slices. Each file is read in place by the slice that contains most of its rows, and only the remaining
rows are copied, so very little data is copied for a log written in roughly arrival order.

``work_dir`` contains one plan per backlog and a feed directory. Each step of a plan is moved into
the feed directory, along with its copied rows, just before it runs::

    replay/plans/0000000001-backlog/_plan.json
    replay/plans/0000000001-backlog/slice=1/
    replay/feed/0000000001-backlog-000000/
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lullwatch.operators.joins import lookup_join
from lullwatch.session import MICRO_BATCH_BYTES, materialize
from lullwatch.sources.folders import Folder
from lullwatch.sources.results import AppendTable
from lullwatch.sources.tables import TableFiles
from lullwatch.streaming.branches import Branch, run

MIN_REPLAY_BATCHES = 1


def replay(
    log: TableFiles, job: Callable[[DataFrame], Sequence[Branch]], work_dir: str
) -> None:
    """Run ``job`` on the files in ``log`` not yet fully processed by a previous call with this ``work_dir``.

    New rows should not be older than existing ones, because the clock is monotonic. A file modified after
    it was ingested is rejected, because its new rows cannot be distinguished from its old ones.
    """
    spark = log.spark
    plans_folder = Folder(spark, f"{work_dir}/replay/plans")
    feed = AppendTable(spark, f"{work_dir}/replay/feed", log.schema)
    plans = {
        name: plans_folder.read_json(f"{name}/_plan.json")
        for name in plans_folder.names()
    }
    if backlog := log.added_since(
        {file: size for plan in plans.values() for file, size in plan["sizes"].items()}
    ):
        name = plans_folder.commit_version(
            "backlog",
            lambda staging_dir, _: _plan(log, backlog, Folder(spark, staging_dir)),
        )
        plans[name] = plans_folder.read_json(f"{name}/_plan.json")

    # Rerun the most recently started step, since it may have been interrupted.
    last_started_step = max(feed.folder.names(), default="")
    for name, plan in plans.items():
        for slice_index, files in enumerate(plan["files"]):
            step = f"{name}-{slice_index:06d}"
            if step > last_started_step:
                feed.folder.adopt(
                    plans_folder.child(f"{name}/slice={slice_index}"), step
                )
            if step >= last_started_step:
                in_place_df = log.stream(files).filter(
                    _slice_number(plan["ends"]) == slice_index
                )
                run(
                    job(in_place_df.unionByName(feed.stream())),
                    f"{work_dir}/checkpoint",
                )


def _plan(log: TableFiles, sizes: dict[str, int], folder: Folder) -> None:
    """Write the slice boundaries and the files each slice reads in place, and copy rows outside their file's slice."""
    num_slices = max(MIN_REPLAY_BATCHES, -(-sum(sizes.values()) // MICRO_BATCH_BYTES))
    ends, files_by_slice = [], [list(sizes)]
    if num_slices > 1:
        df = log.read(list(sizes))
        quantiles = [i / num_slices for i in range(1, num_slices)]
        ends = df.agg(
            F.percentile_approx(F.unix_micros("arrival_ts"), quantiles, 20 * num_slices)
        ).first()[0]
        ends = sorted(set(ends or []))
        df = df.withColumn("slice", _slice_number(ends))
        counts = df.groupBy("file", "slice").count()
        primary_slices = materialize(
            counts.groupBy("file").agg(F.max_by("slice", "count").alias("home"))
        )
        out_of_slice_df = (
            lookup_join(df, primary_slices, ["file"])
            .filter("slice != home")
            .drop("file", "home")
        )
        out_of_slice_df.write.partitionBy("slice").parquet(folder.path)
        files_by_slice = [[] for _ in range(len(ends) + 1)]
        for file, primary_slice in primary_slices.toLocalIterator():
            files_by_slice[primary_slice].append(file)
    for slice_index in range(len(files_by_slice)):
        Folder(log.spark, folder.child(f"slice={slice_index}")).create()
    folder.write_json(
        "_plan.json", {"sizes": sizes, "ends": ends, "files": files_by_slice}
    )


def _slice_number(ends: Sequence[int], first: int = 0) -> Column:
    """Build a binary search expression for ``first`` plus the number of ``ends`` earlier than ``arrival_ts``."""
    if not ends:
        return F.lit(first)
    mid = len(ends) // 2
    left = _slice_number(ends[:mid], first)
    right = _slice_number(ends[mid + 1 :], first + mid + 1)
    return F.when(F.unix_micros("arrival_ts") <= ends[mid], left).otherwise(right)
