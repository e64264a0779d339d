"""DuckDB reference queries for the jobs in ``activity``."""

from lullwatch.plans.common_sql import LATEST_ARRIVAL_US, LOG_CTES, period_start_sql

CLOSED_WINDOW_COUNTS = f"""WITH {LOG_CTES},
windowed AS (
    SELECT *, {period_start_sql("publish_us", 60)} AS window_start_us, window_start_us + 180000000 AS deadline FROM log
)
SELECT subscription_id, window_start_us, count(*) AS message_count, count(*) FILTER (heartbeat) AS heartbeat_count,
       sum(size)::BIGINT AS payload_bytes
FROM windowed WHERE arrival_us < deadline AND deadline <= {LATEST_ARRIVAL_US} GROUP BY ALL"""

SLIDING_RATES = f"""WITH {LOG_CTES},
windowed AS (
    SELECT forward_topic_id, {period_start_sql("arrival_us", 60)} - unnest(range(5)) * 60000000 AS window_start_us
    FROM real_log JOIN subscriptions USING (subscription_id) WHERE forward_topic_id IS NOT NULL
)
SELECT *, count(*) AS message_count, count(*) / 300 AS per_second FROM windowed GROUP BY ALL"""

ENDED_SESSIONS = f"""WITH {LOG_CTES},
instants AS (
    SELECT subscription_id, arrival_us, count(*) AS n, sum(size) AS size,
           arrival_us - lag(arrival_us) OVER (PARTITION BY subscription_id ORDER BY arrival_us) AS pause
    FROM real_log GROUP BY subscription_id, arrival_us
),
numbered AS (
    SELECT *, count(*) FILTER (pause >= 5000000) OVER (PARTITION BY subscription_id ORDER BY arrival_us) AS burst
    FROM instants
)
SELECT subscription_id, min(arrival_us) AS start_us, max(arrival_us) + 5000000 AS end_us,
       sum(n)::BIGINT AS message_count, sum(size)::BIGINT AS payload_bytes
FROM numbered GROUP BY subscription_id, burst HAVING end_us <= {LATEST_ARRIVAL_US}"""

SILENCE_ALERTS = f"""WITH {LOG_CTES}
SELECT subscription_id, arrival_us + 60000000 AS alert_us,
       lead(arrival_us) OVER (PARTITION BY subscription_id ORDER BY arrival_us) AS resumed_us
FROM (SELECT DISTINCT subscription_id, arrival_us FROM real_log)
QUALIFY alert_us <= coalesce(resumed_us, {LATEST_ARRIVAL_US})"""

SUBSCRIPTION_STATUS = f"""WITH {LOG_CTES},
seen AS (SELECT *, arrival_us >= {LATEST_ARRIVAL_US} - 15000000 AS recent FROM log)
SELECT subscription_id, subscription_name, count(*) FILTER (NOT heartbeat) AS real_count,
       count(*) FILTER (heartbeat) AS heartbeat_count, max(arrival_us) AS last_arrival_us,
       max(arrival_us) FILTER (NOT heartbeat) AS last_real_us,
       CASE WHEN bool_or(recent AND NOT heartbeat) THEN 'active'
            WHEN bool_or(recent) THEN 'idle'
            WHEN count(arrival_us) > 0 THEN 'silent'
            ELSE 'unread' END AS status
FROM seen FULL JOIN subscriptions USING (subscription_id) GROUP BY subscription_id, subscription_name"""
