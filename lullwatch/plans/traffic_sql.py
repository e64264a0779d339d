"""DuckDB reference queries for the jobs in ``traffic``."""

from lullwatch.plans.common_sql import LOG_CTES, period_start_sql

TOPIC_PUBLISH_VOLUME = f"""WITH {LOG_CTES},
once AS (
    SELECT * FROM log JOIN subscriptions USING (subscription_id) WHERE topic_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY topic_id, message_id ORDER BY arrival_us, subscription_id) = 1
)
SELECT topic_id, make_timestamp(publish_us)::DATE AS publish_day, topic_name, count(*) AS message_count,
       count(*) FILTER (heartbeat) AS heartbeat_count, sum(size)::BIGINT AS payload_bytes,
       avg(heartbeat::INTEGER) AS heartbeat_share
FROM once LEFT JOIN topics USING (topic_id) GROUP BY ALL"""

FREQUENT_PAYLOADS = f"""WITH {LOG_CTES}
SELECT coalesce(hex(payload), '') AS payload_hex, count(*) AS estimated_count,
       (SELECT count(*) FROM real_log) AS total_rows
FROM real_log GROUP BY payload_hex HAVING count(*) * 1000 >= (SELECT count(*) FROM real_log)"""

_EDGES_CTE = """
links AS (
    SELECT subscription_id, topic_id AS source, forward_topic_id AS target FROM subscriptions
    WHERE topic_id IS NOT NULL AND forward_topic_id IS NOT NULL
)"""

TOPIC_REACH = f"""WITH RECURSIVE {_EDGES_CTE},
search(origin, frontier, visited, hops) AS (
    SELECT DISTINCT source, [source], [source], 0 FROM links
    UNION ALL
    SELECT origin, list(DISTINCT target), visited || list(DISTINCT target), hops + 1
    FROM (SELECT *, unnest(frontier) AS source FROM search) JOIN links USING (source)
    WHERE NOT list_contains(visited, target) GROUP BY origin, visited, hops
)
SELECT origin AS source_topic_id, unnest(frontier) AS target_topic_id, hops FROM search WHERE hops > 0"""

FORWARDING_LOOPS = f"""WITH RECURSIVE {_EDGES_CTE},
reach(source, target) AS (
    SELECT source, target FROM links
    UNION SELECT r.source, l.target FROM reach r JOIN links l ON r.target = l.source
),
mutual AS (SELECT source, target FROM reach INTERSECT SELECT target, source FROM reach),
loops AS (SELECT source, min(target) AS loop_id, count(*) AS loop_topics FROM mutual GROUP BY ALL)
SELECT subscription_id, loop_id, loop_topics FROM links JOIN mutual USING (source, target) JOIN loops USING (source)"""

# The queries below compute the exact values that the sketches estimate.

DISTINCT_TRAFFIC = f"""WITH {LOG_CTES},
periods AS (
    SELECT *, unnest(['hour', 'day', 'all']) AS grain,
           unnest([{period_start_sql("arrival_us", 3600)}, {period_start_sql("arrival_us", 86400)}, 0]) AS period_start_us
    FROM log
)
SELECT grain, period_start_us, count(*) AS row_count, count(DISTINCT message_id) AS distinct_messages,
       count(DISTINCT payload) AS distinct_payloads, count(DISTINCT subscription_id) AS distinct_subscriptions
FROM periods GROUP BY ALL"""

HOURLY_LAGS = f"""WITH {LOG_CTES}
SELECT {period_start_sql("arrival_us", 3600)} AS hour_start_us, list_sort(list(arrival_us - publish_us)) AS lags
FROM log GROUP BY hour_start_us"""

SUBSCRIPTION_GAPS = f"""WITH {LOG_CTES},
steps AS (
    SELECT subscription_id, arrival_us - lag(arrival_us) OVER (PARTITION BY subscription_id ORDER BY arrival_us) AS gap
    FROM real_log
)
SELECT subscription_id, list(gap ORDER BY gap) AS gaps FROM steps WHERE gap > 0 GROUP BY ALL"""
