import pytest

from lullwatch import cli
from lullwatch.functions.clock import SECOND
from tests.compare import collect_sorted_rows
from tests.tables import make_message, write_tables


@pytest.fixture(autouse=True)
def reuse_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_run_passes_cli_options_to_job(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, messages=[make_message(1, 0), make_message(2, 7), make_message(3, 10)]
    )
    cli.main(
        [
            "run",
            "count_per_pane",
            data_dir,
            "--delay-seconds",
            "10",
            "--save-to",
            f"{tmp_path}/result",
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/result")) == [
        (0, 10 * SECOND, 2),
        (10 * SECOND, 20 * SECOND, 1),
    ]


def test_monitor_rejects_delay_below_one_second(tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(
            ["monitor", str(tmp_path), f"{tmp_path}/checkpoint", "--delay-seconds", "0"]
        )
    assert "delay_seconds must be at least 1" in capsys.readouterr().err


@pytest.mark.parametrize(
    "job", ["idle_episodes", "replay_archive", "compact_window_files"]
)
def test_missing_input_path_is_rejected_and_not_created(tmp_path, capsys, job):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["run", job, f"{tmp_path}/mistyped"])
    assert "mistyped" in capsys.readouterr().err and not list(tmp_path.iterdir())


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main(["run", "--help"])
    assert set(cli.get_jobs()) <= set(capsys.readouterr().out.split())
