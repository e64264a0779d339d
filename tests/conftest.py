import contextlib
import itertools
import os
from pathlib import Path

import pytest

from lullwatch.session import build_session, setting
from lullwatch.sources.folders import Folder
from lullwatch.streaming import replay
from tests.tables import make_edge_case_rows, write_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession with a large UTC offset to expose any dependence on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="session", params=["sf0.01", "awkward", "empty"])
def data_dir(request, tmp_path_factory):
    """Parametrize tests over three datasets: realistic, edge-case and empty."""
    if request.param == "awkward":
        return request.getfixturevalue("awkward_dir")
    if request.param == "empty":
        return write_tables(tmp_path_factory.mktemp("empty"))
    return str(request.getfixturevalue("data_root") / request.param)


@pytest.fixture
def crash_once(monkeypatch):
    """Fail the ``nth`` commit whose path contains ``marker``, just before or just after it becomes visible."""

    def inject_failure(marker, nth=1, moment="before"):
        original_adopt = Folder.adopt
        match_counter = itertools.count(1)

        def failing_adopt(folder, source, name):
            should_fail = (
                marker in folder.child(name)
                and "/_" not in folder.path
                and next(match_counter) == nth
            )
            if moment == "after" or not should_fail:
                original_adopt(folder, source, name)
            if should_fail:
                raise OSError("staged crash")

        monkeypatch.setattr(Folder, "adopt", failing_adopt)

    return inject_failure


@pytest.fixture
def forced_restarts(monkeypatch):
    """Force even a small log to replay in three batches, restarting the job between them."""
    monkeypatch.setattr(replay, "MIN_REPLAY_BATCHES", 3)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    with contextlib.ExitStack() as stack:
        yield lambda name, value: stack.enter_context(setting(spark, name, value))
