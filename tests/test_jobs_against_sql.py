import pytest

from lullwatch.operators import joins
from lullwatch.plans import activity, audits, files, idleness, monitoring, traffic
from tests.compare import assert_matches_sql
from tests.statements import REFERENCE_SQL

pytestmark = pytest.mark.usefixtures("forced_restarts")


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), REFERENCE_SQL[job], data_dir)


@pytest.mark.parametrize(
    "job",
    [
        monitoring.monitor_subscriptions,
        activity.stream_sliding_rates,
        idleness.export_on_idle,
        idleness.job_run_panes,
        audits.missing_deliveries,
        audits.reconcile_forwarding,
        files.merge_late_lines,
        traffic.forwarding_loops,
    ],
)
def test_job_matches_reference_sql_with_broadcast_disabled(
    spark, awkward_dir, configure, monkeypatch, job
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 3)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_matches_sql(job(spark, awkward_dir), REFERENCE_SQL[job], awkward_dir)
