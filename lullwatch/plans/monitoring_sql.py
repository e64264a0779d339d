"""DuckDB reference queries for the jobs in ``monitoring`` that use recorded arrival times."""

from lullwatch.plans.common_sql import (
    LATEST_ARRIVAL_US,
    SUBSCRIPTION_PANE_CTES,
    WHOLE_LOG_PANE_CTES,
)

_FIRED_PANES_CTE = (
    f"fired AS (SELECT * FROM panes WHERE pane_close_us <= {LATEST_ARRIVAL_US})"
)

FIRED_PANE_COUNTS = f"""WITH RECURSIVE {WHOLE_LOG_PANE_CTES}, {_FIRED_PANES_CTE}
SELECT pane_open_us, pane_close_us, message_count FROM fired"""

IDLE_SIGNALS = f"""WITH RECURSIVE {WHOLE_LOG_PANE_CTES}, {_FIRED_PANES_CTE}
SELECT pane_open_us, pane_close_us, '1' AS payload_text FROM fired WHERE message_count = 1"""

PUBLISHED_MESSAGES = f"""WITH RECURSIVE {WHOLE_LOG_PANE_CTES}, {_FIRED_PANES_CTE}
SELECT 'bq_topic' AS topic, message_id, arrival_us AS at_us, payload_text FROM real_log
UNION ALL SELECT 'foo', NULL, pane_close_us, 'dummy' FROM fired
UNION ALL SELECT 'export', NULL, pane_close_us, '1' FROM fired WHERE message_count = 1"""

BRANCH_COUNTS = f"""WITH RECURSIVE {SUBSCRIPTION_PANE_CTES}, {_FIRED_PANES_CTE},
accepted AS (SELECT * FROM subscriptions WHERE coalesce(delay_seconds, 5) >= 1),
sent(subscription_id, branch, topic_id) AS (
    SELECT subscription_id, 'forward', forward_topic_id FROM real_log JOIN accepted USING (subscription_id)
    UNION ALL SELECT stream, 'heartbeat', topic_id FROM fired JOIN accepted ON stream = subscription_id
    UNION ALL SELECT stream, 'idle', signal_topic_id FROM fired JOIN accepted ON stream = subscription_id
              WHERE message_count = 1
    UNION ALL SELECT subscription_id, 'rejected', NULL FROM log ANTI JOIN accepted USING (subscription_id)
)
SELECT subscription_id, branch, topic_id, count(*) AS message_count FROM sent GROUP BY ALL"""
