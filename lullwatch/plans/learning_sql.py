"""DuckDB reference queries for the model-independent columns of the jobs in ``learning``."""

from lullwatch.plans.common_sql import (
    LATEST_ARRIVAL_US,
    LOG_CTES,
    build_pane_ctes,
    period_start_sql,
)

_LAST_DAY_START_US = period_start_sql(LATEST_ARRIVAL_US, 86400)

IDLE_PANE_OUTCOMES = f"""WITH RECURSIVE {LOG_CTES},
{build_pane_ctes("SELECT subscription_id AS stream, 5000000 AS delay, arrival_us FROM log")}
SELECT stream AS subscription_id, pane_close_us, EXISTS (
           SELECT 1 FROM real_log r
           WHERE r.subscription_id = stream AND arrival_us >= pane_close_us AND arrival_us < pane_close_us + 15000000
       ) AS resumed,
       pane_close_us + 15000000 <= {_LAST_DAY_START_US} AS in_training, pane_close_us >= {_LAST_DAY_START_US} AS held_out
FROM panes WHERE message_count = 1"""

LAST_DAY_COUNTS = f"""WITH {LOG_CTES},
known AS (
    SELECT subscription_id,
           count(*) * 3600000000 / ({_LAST_DAY_START_US} - (SELECT min({period_start_sql("arrival_us", 86400)}) FROM log))
               AS flat_forecast
    FROM real_log WHERE arrival_us < {_LAST_DAY_START_US} GROUP BY subscription_id
),
hours AS (SELECT *, {_LAST_DAY_START_US} + unnest(range(24)) * 3600000000 AS hour_start_us FROM known),
actual AS (SELECT subscription_id, {period_start_sql("arrival_us", 3600)} AS hour_start_us, message_id FROM real_log)
SELECT subscription_id, hour_start_us, count(message_id) AS actual_count, flat_forecast
FROM hours LEFT JOIN actual USING (subscription_id, hour_start_us) GROUP BY ALL"""

TRAFFIC_SHAPES = f"""WITH {LOG_CTES},
steps AS (
    SELECT *, arrival_us - lag(arrival_us) OVER (PARTITION BY subscription_id, heartbeat ORDER BY arrival_us) AS gap
    FROM log
)
SELECT subscription_id, ln(count(*) FILTER (NOT heartbeat)) AS log_volume, avg(heartbeat::INTEGER) AS heartbeat_share,
       avg((gap < 1000000)::INTEGER) FILTER (NOT heartbeat) AS burst_share
FROM steps GROUP BY ALL HAVING count(*) FILTER (NOT heartbeat) >= 2"""

# Precision and recall of the intervals in an additional ``flagged`` table against outage tickets, matched by overlap.
TICKET_AGREEMENT = """
WITH matches AS (
    SELECT subscription_id, start_us, outage_id FROM flagged JOIN producer_outages USING (subscription_id)
    WHERE epoch_us(started_ts) < end_us AND coalesce(start_us < epoch_us(ended_ts), true)
)
SELECT count(DISTINCT (subscription_id, start_us)) / (SELECT count(*) FROM flagged) AS precision,
       count(DISTINCT outage_id) / (SELECT count(*) FROM producer_outages) AS recall,
       (SELECT count(*) FROM flagged) AS flags
FROM matches"""
