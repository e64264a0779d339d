"""DuckDB reference queries for the jobs in ``idleness``."""

from lullwatch.plans.common_sql import SUBSCRIPTION_PANE_CTES, build_pane_ctes

IDLE_EPISODES = f"""WITH RECURSIVE {SUBSCRIPTION_PANE_CTES},
linked AS (
    SELECT *, lag(message_count) OVER w = 1 AND pane_open_us - lag(pane_close_us) OVER w < delay AS continues
    FROM panes WINDOW w AS (PARTITION BY stream ORDER BY pane_number)
),
numbered AS (
    SELECT *, count_if(continues IS NOT TRUE) OVER (PARTITION BY stream ORDER BY pane_number) AS episode
    FROM linked WHERE message_count = 1
)
SELECT stream AS subscription_id, min(pane_open_us) AS start_us, max(pane_close_us) AS end_us, count(*) AS idle_panes
FROM numbered GROUP BY stream, episode"""

IDLE_SIGNAL_AUDIT = f"""WITH RECURSIVE {SUBSCRIPTION_PANE_CTES},
judged AS (SELECT subscription_id, pane_number, count(*) AS n, bool_and(heartbeat) AS quiet FROM paned GROUP BY ALL)
SELECT subscription_id, count(*) AS pane_count,
       count(*) FILTER (n = 1 AND quiet) AS true_idle, count(*) FILTER (n = 1 AND NOT quiet) AS false_idle,
       count(*) FILTER (n > 1 AND quiet) AS missed_idle, count(*) FILTER (n > 1 AND NOT quiet) AS busy
FROM judged GROUP BY ALL"""

_DELAY_SWEEP_PANE_CTES = build_pane_ctes("""
    SELECT subscription_id AS stream, unnest([1, 2, 5, 10, 30, 60, 300]) * 1000000 AS delay,
           epoch_us(arrival_ts) AS arrival_us
    FROM messages""")

PANE_DELAY_SWEEP = f"""WITH RECURSIVE {_DELAY_SWEEP_PANE_CTES}
SELECT stream AS subscription_id, delay // 1000000 AS delay_seconds, count(DISTINCT pane_number) AS pane_count,
       count(*) FILTER (message_count = 1) AS idle_panes, max(message_count) AS largest_pane,
       avg(pane_close_us - arrival_us) / 1e6 AS mean_wait_seconds
FROM paned NATURAL JOIN panes GROUP BY stream, delay"""

HEARTBEAT_ROUND_TRIPS = f"""WITH RECURSIVE {SUBSCRIPTION_PANE_CTES},
echoes AS (
    SELECT subscription_id, arrival_us, min(message_id) AS id FROM log WHERE payload = 'dummy'::BLOB GROUP BY ALL
)
SELECT stream AS subscription_id, pane_close_us,
       CASE WHEN arrival_us < pane_close_us + delay THEN id END AS echo_message_id,
       CASE WHEN arrival_us < pane_close_us + delay THEN arrival_us - pane_close_us END AS round_trip_micros
FROM panes ASOF LEFT JOIN echoes e ON stream = e.subscription_id AND pane_close_us <= arrival_us"""

EXPORT_BATCHES = f"""WITH RECURSIVE {SUBSCRIPTION_PANE_CTES},
exports AS (SELECT stream, pane_close_us AS exported_us FROM panes WHERE message_count = 1)
SELECT subscription_id, row_number() OVER (PARTITION BY subscription_id ORDER BY min(arrival_us)) AS batch_number,
       exported_us, min(arrival_us) AS first_arrival_us, count(*) AS row_count, sum(size)::BIGINT AS payload_bytes
FROM paned p ASOF LEFT JOIN exports e ON p.stream = e.stream AND arrival_us < exported_us
WHERE NOT heartbeat GROUP BY subscription_id, exported_us"""

_RUNS_CTES = """
runs AS (
    SELECT run_id, subscription_id, end_state, epoch_us(started_ts) AS start_us,
           epoch_us(coalesce(stopped_ts, (
               SELECT min(n.started_ts) FROM job_runs n
               WHERE n.subscription_id = r.subscription_id AND n.started_ts > r.started_ts
           ))) AS end_us,
           coalesce(delay_seconds, 5)::BIGINT * 1000000 AS delay
    FROM job_runs r LEFT JOIN subscriptions USING (subscription_id) WHERE delay > 0
),
covered AS (
    SELECT run_id AS stream, delay, epoch_us(arrival_ts) AS arrival_us FROM runs JOIN messages USING (subscription_id)
    WHERE arrival_us >= start_us AND (end_us IS NULL OR arrival_us < end_us)
)"""

STALLED_HEARTBEATS = f"""WITH {_RUNS_CTES},
moments(run_id, at_us) AS (
    SELECT stream, arrival_us FROM covered UNION SELECT run_id, end_us FROM runs WHERE end_us IS NOT NULL
),
steps AS (SELECT *, lead(at_us) OVER (PARTITION BY run_id ORDER BY at_us) AS next_us FROM moments)
SELECT run_id, subscription_id, at_us AS stall_start_us, next_us AS stall_end_us,
       next_us IS DISTINCT FROM end_us AS recovered
FROM steps JOIN runs USING (run_id) WHERE next_us - at_us > 3 * delay"""

JOB_RUN_PANES = f"""WITH RECURSIVE {_RUNS_CTES}, {build_pane_ctes("SELECT * FROM covered")},
judged AS (
    SELECT run_id, subscription_id, end_state, message_count AS n, coalesce(pane_close_us > end_us, false) AS cut_off
    FROM runs LEFT JOIN panes ON stream = run_id
)
SELECT run_id, subscription_id, end_state, coalesce(sum(n), 0)::BIGINT AS message_count,
       count(n) FILTER (NOT cut_off) AS fired_panes, count(*) FILTER (NOT cut_off AND n = 1) AS idle_signals,
       coalesce(sum(n) FILTER (cut_off), 0)::BIGINT AS unfired_messages
FROM judged GROUP BY ALL"""
