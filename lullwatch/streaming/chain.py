"""Run a chain of monitors over a bounded source, using their idle signals to shut them down in order."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lullwatch.operators.messages import is_idle
from lullwatch.sources.results import AppendTable
from lullwatch.streaming.branches import Branch, run, prefix_branch_names
from lullwatch.streaming.monitor import Monitor
from lullwatch.streaming.panes import LIVE_PANES_SCHEMA


def drain_chain(
    source: DataFrame, stages: Sequence[Monitor], work_dir: str, poll_seconds: float
) -> list[AppendTable]:
    """Run ``source`` through ``stages``, each monitoring the previous stage's output. Return their pane logs.

    All stages run concurrently. The most upstream running stage stops at its first idle pane that opened
    after all of its input was counted and the previous stage had stopped. By then it has forwarded
    everything, so the next stage's input is complete. A stage with empty input fires no panes.
    Calling again with the same ``work_dir`` resumes after a failure.
    """
    spark = source.sparkSession
    checkpoint = f"{work_dir}/checkpoint"
    names = [f"stage-{index + 1}" for index in range(len(stages))]
    sources = [source, *(stage.forwarded.subscribe() for stage in stages[:-1])]
    logs = [
        AppendTable(spark, f"{work_dir}/{name}/panes", LIVE_PANES_SCHEMA)
        for name in names
    ]
    jobs = [
        prefix_branch_names(name, stage.live(log, stream))
        for name, stage, log, stream in zip(names, stages, logs, sources)
    ]

    upstream_stop_us = 0
    for index, (name, stream, log) in enumerate(zip(names, sources, logs)):
        if source_count := _count_rows(stream, f"{work_dir}/{name}/source_count"):
            is_drained = _drained(log, source_count, upstream_stop_us)
            if not is_drained():
                run(
                    [branch for job in jobs[index:] for branch in job],
                    checkpoint,
                    poll_seconds,
                    is_drained,
                )
            forwarding_branch, _ = jobs[index]
            run([forwarding_branch], checkpoint)
            upstream_stop_us = log.read().agg(F.max("pane_close_us")).first()[0]
    return logs


def _count_rows(stream: DataFrame, work_dir: str) -> int:
    counts_table = AppendTable(stream.sparkSession, f"{work_dir}/counts", "count long")
    count_branch = Branch(
        "tally",
        stream.select(),
        lambda batch: counts_table.append(batch.rows.groupBy().count(), batch.name),
    )
    run([count_branch], work_dir)
    return counts_table.read().agg(F.sum("count")).first()[0] or 0


def _drained(
    log: AppendTable, source_count: int, upstream_stop_us: int
) -> Callable[[], bool]:
    """Return a check for an idle pane that opened after all input was counted and the upstream stage had stopped.

    The log has one row per fired pane, so it is small enough to sort in a single task.
    """
    preceding_panes = Window.orderBy("pane_number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    all_counted = (
        F.sum(F.col("message_count") - F.col("fed_back")).over(preceding_panes)
        >= source_count
    )
    is_final = (
        all_counted & is_idle() & (F.col("pane_open_us") >= upstream_stop_us)
    ).alias("final")
    return log.watch(lambda panes: not panes.select(is_final).filter("final").isEmpty())
