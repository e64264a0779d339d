"""DuckDB reference queries for the jobs in ``panes``."""

from lullwatch.plans.common_sql import (
    LOG_CTES,
    SUBSCRIPTION_PANE_CTES,
    WHOLE_LOG_PANE_CTES,
    build_pane_ctes,
)

MESSAGE_PANES = f"""WITH RECURSIVE {WHOLE_LOG_PANE_CTES}
SELECT message_id, subscription_id, arrival_us, pane_number, pane_open_us, pane_close_us FROM paned"""

PANE_COUNTS = f"WITH RECURSIVE {WHOLE_LOG_PANE_CTES} SELECT pane_open_us, pane_close_us, message_count FROM panes"

IDLE_PANES = f"{PANE_COUNTS} WHERE message_count = 1"

COUNT_MESSAGES = f"SELECT pane_open_us, pane_close_us, message_count::VARCHAR AS payload_text FROM ({PANE_COUNTS})"

HEARTBEATS = (
    f"SELECT pane_open_us, pane_close_us, 'dummy' AS payload_text FROM ({PANE_COUNTS})"
)

_EVENT_PANE_CTES = build_pane_ctes(
    "SELECT event_id, 0 AS stream, 300000000 AS delay, epoch_us(ts) AS arrival_us FROM events WHERE ts IS NOT NULL"
)

EVENT_LOG_IDLE_SIGNALS = f"""WITH RECURSIVE {_EVENT_PANE_CTES}
SELECT pane_open_us, pane_close_us, event_id, '1' AS payload_text FROM paned
QUALIFY count(*) OVER (PARTITION BY pane_number) = 1"""

SUBSCRIPTION_PANE_COUNTS = f"""WITH RECURSIVE {SUBSCRIPTION_PANE_CTES}
SELECT subscription_id, pane_number, pane_open_us, pane_close_us, count(*) AS message_count,
       count(*) FILTER (heartbeat) AS heartbeat_count
FROM paned GROUP BY ALL"""

FEEDBACK_PANES = f"""WITH RECURSIVE {LOG_CTES},
queue AS MATERIALIZED (
    SELECT subscription_id, arrival_us, row_number() OVER (PARTITION BY subscription_id ORDER BY arrival_us) AS place
    FROM real_log
),
walk(subscription_id, place, pane_number, pane_open_us) AS (
    SELECT subscription_id, place, 1::BIGINT, arrival_us FROM queue WHERE place = 1
    UNION ALL
    SELECT subscription_id, place, pane_number + periods + (phase >= 5000000)::BIGINT,
           if(phase >= 5000000, arrival_us, arrival_us - phase)
    FROM (
        SELECT q.*, pane_number, (arrival_us - pane_open_us) // 5200000 AS periods,
               (arrival_us - pane_open_us) % 5200000 AS phase
        FROM walk w JOIN queue q ON q.subscription_id = w.subscription_id AND q.place = w.place + 1
    )
)
SELECT subscription_id, pane_number, pane_open_us, count(*) + (pane_number > 1)::BIGINT AS message_count,
       pane_number - 1 - lag(pane_number, 1, 0) OVER (PARTITION BY subscription_id ORDER BY pane_number)
           AS idle_panes_before
FROM walk GROUP BY subscription_id, pane_number, pane_open_us"""

COUNT_OR_TIME_PANES = """
WITH RECURSIVE queue AS MATERIALIZED (
    SELECT subscription_id, epoch_us(arrival_ts) AS pane_open_us, row_number() OVER in_order AS place,
           list(epoch_us(arrival_ts)) OVER (in_order ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next_ten
    FROM messages WINDOW in_order AS (PARTITION BY subscription_id ORDER BY arrival_ts)
),
candidates AS MATERIALIZED (
    SELECT *, len([t FOR t IN next_ten IF t < pane_open_us + 5000000]) AS message_count FROM queue
),
walk(subscription_id, place, pane_number) AS (
    SELECT DISTINCT subscription_id, 1::BIGINT, 1::BIGINT FROM queue
    UNION ALL
    SELECT subscription_id, place + message_count, pane_number + 1
    FROM walk JOIN candidates USING (subscription_id, place)
)
SELECT subscription_id, pane_number, pane_open_us,
       if(message_count = 10, next_ten[10], pane_open_us + 5000000) AS fired_us, message_count,
       if(message_count = 10, 'count', 'time') AS fired_by
FROM walk JOIN candidates USING (subscription_id, place)"""
