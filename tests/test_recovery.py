"""Rerunning a job after a failure at any write must produce the same result as an uninterrupted run."""

import pytest

from lullwatch.functions.clock import SECOND
from lullwatch.plans import (
    activity,
    audits,
    files,
    idleness,
    messages,
    monitoring,
    panes,
)
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.statements import REFERENCE_SQL
from tests.tables import make_message, write_tables

pytestmark = pytest.mark.usefixtures("forced_restarts")


@pytest.mark.parametrize(
    ("job", "failing_output", "nth_write", "moment"),
    [
        (monitoring.monitor_stream, "/topics/bq_topic/", 2, "before"),
        (monitoring.monitor_stream, "/topics/export/", 2, "before"),
        (monitoring.monitor_stream, "/carried/", 3, "before"),
        (monitoring.monitor_subscriptions, "/rejects/", 2, "before"),
        (monitoring.monitor_subscriptions, "/carried/", 2, "before"),
        (monitoring.idle_signals, "/carried/", 2, "before"),
        (monitoring.stream_pane_counts, "/pane_counts/", 2, "before"),
        (monitoring.stream_pane_counts, "/replay/feed/", 2, "before"),
        (messages.read_messages, "/log/", 1, "before"),
        (messages.publish_messages, "/topic/", 2, "before"),
        (messages.fan_out, "/text/", 1, "before"),
        (messages.forward_payloads, "/forwarded/", 1, "before"),
        (messages.stream_forward_once, "/forwarded/", 2, "before"),
        (messages.import_message_dump, "/quarantine/", 1, "before"),
        (messages.load_payload_table, "/payloads/", 2, "before"),
        (panes.subscription_pane_counts, "/pane_history/", 1, "before"),
        (idleness.export_on_idle, "/exports/", 1, "before"),
        (audits.quarantine_malformed_payloads, "/malformed/", 1, "before"),
        (files.archive_payloads, "/archive/", 1, "before"),
        (files.merge_late_lines, "/archive/", 3, "before"),
        (activity.stream_window_counts, "/window_counts/", 3, "before"),
        (activity.stream_sliding_rates, "/rates/", 2, "before"),
        (activity.stream_sessions, "/carried/", 2, "before"),
        (activity.stream_silence_alerts, "/carried/", 2, "before"),
        (activity.stream_subscription_status, "/status/", 1, "before"),
        (monitoring.monitor_stream, "/carried/", 2, "after"),
        (monitoring.stream_pane_counts, "/replay/feed/", 3, "after"),
        (messages.forward_payloads, "/forwarded/", 1, "after"),
        (messages.stream_forward_once, "/forwarded/", 2, "after"),
        (activity.stream_window_counts, "/window_counts/", 2, "after"),
        (activity.stream_sliding_rates, "/rates/", 2, "after"),
        (activity.stream_subscription_status, "/status/", 1, "after"),
    ],
)
def test_reruns_after_crash_cause_no_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path, crash_once, job, failing_output, nth_write, moment
):
    crash_once(failing_output, nth_write, moment)
    with pytest.raises(Exception, match="staged crash"):
        job(spark, awkward_dir, str(tmp_path))
    assert not spark.streams.active

    job(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        job(spark, awkward_dir, str(tmp_path)), REFERENCE_SQL[job], awkward_dir
    )


def test_late_message_in_exported_pane_is_exported_exactly_once(spark, tmp_path):
    def run_export(*log):
        batches_df = idleness.export_on_idle(
            spark, write_tables(tmp_path / str(len(log)), messages=log), str(tmp_path)
        )
        return collect_sorted_rows(
            batches_df, "batch_number", "exported_us", "row_count"
        )

    first_batch = (1, 5 * SECOND, 1)
    log = [
        make_message(1, 0),
        make_message(2, 0),
        make_message(3, 6, b"dummy"),
        make_message(4, 20),
    ]
    assert run_export(*log[:1]) == [first_batch]
    assert run_export(*log[:2]) == [first_batch, (2, None, 1)]
    assert run_export(*log[:3]) == [first_batch, (2, 11 * SECOND, 1)]
    assert run_export(*log) == [first_batch, (2, 11 * SECOND, 1), (3, 25 * SECOND, 1)]
