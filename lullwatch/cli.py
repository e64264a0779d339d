"""Command-line interface: ``monitor`` watches a topic until stopped, and ``run`` executes a built-in job."""

from __future__ import annotations

import argparse
import inspect
import signal
import threading
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lullwatch.operators.panes import DEFAULT_DELAY_SECONDS
from lullwatch.plans import (
    activity,
    audits,
    files,
    idleness,
    learning,
    messages,
    monitoring,
    panes,
    traffic,
)
from lullwatch.session import build_session
from lullwatch.sources.topics import Topic
from lullwatch.streaming.monitor import TOPIC_NAMES, Monitor

_JOB_MODULES = (
    monitoring,
    messages,
    panes,
    idleness,
    files,
    activity,
    audits,
    traffic,
    learning,
)
_OPTION_TYPES = {"int": int, "float": float}


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in jobs, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv``, which defaults to the process arguments, and run the selected command."""
    parser = _parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    master = options.pop("master")
    try:
        command(build_session(master), **options)
    except (ValueError, AnalysisException) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def _monitor(
    spark: SparkSession,
    topics_dir: str,
    checkpoint: str,
    source: str | None,
    delay_seconds: int,
    poll_seconds: float,
) -> None:
    monitor = Monitor.in_folder(spark, topics_dir, delay_seconds)
    stop_event = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    monitor.watch(
        checkpoint,
        poll_seconds,
        stop_event.is_set,
        source=Topic(spark, source) if source else None,
    )


def _run_job(
    spark: SparkSession,
    job: Callable[..., DataFrame],
    save_to: str | None,
    **settings: object,
) -> None:
    result_df = job(spark, **settings)
    if save_to:
        result_df.write.parquet(save_to)
    else:
        result_df.show()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lullwatch")
    parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True)

    monitor_parser = subparsers.add_parser(
        "monitor", help="monitor a topic on the wall clock until stopped"
    )
    monitor_parser.add_argument(
        "topics_dir", help=f"the folder of the topics {', '.join(TOPIC_NAMES.values())}"
    )
    monitor_parser.add_argument(
        "checkpoint", help="the folder from which a restart resumes"
    )
    monitor_parser.add_argument(
        "--source", help="the folder of a further topic to monitor, which is only read"
    )
    monitor_parser.add_argument(
        "--delay-seconds",
        type=int,
        default=DEFAULT_DELAY_SECONDS,
        help="default: %(default)s",
    )
    monitor_parser.add_argument(
        "--poll-seconds", type=float, default=0.5, help="default: %(default)s"
    )
    monitor_parser.set_defaults(command=_monitor)

    job_subparsers = subparsers.add_parser("run", help="run one job").add_subparsers(
        required=True, metavar="JOB"
    )
    for name, job in get_jobs().items():
        description = inspect.getdoc(job)
        job_parser = job_subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        _add_parameters(job_parser, job)
        job_parser.add_argument(
            "--save-to",
            help="a new folder for the result; without it a sample is printed",
        )
        job_parser.set_defaults(command=_run_job, job=job)
    return parser


def _add_parameters(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    _spark, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name)
        else:
            flag = "--" + parameter.name.replace("_", "-")
            arg_type = _OPTION_TYPES.get(parameter.annotation, str)
            parser.add_argument(
                flag,
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )
