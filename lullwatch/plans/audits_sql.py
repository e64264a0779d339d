"""DuckDB reference queries for the jobs in ``audits``."""

from lullwatch.plans.common_sql import LOG_CTES

_READERS_CTE = "readers AS (SELECT * FROM subscriptions SEMI JOIN messages USING (subscription_id))"

MALFORMED_PAYLOADS = f"""WITH {LOG_CTES}
SELECT message_id, subscription_id, arrival_us, hex(payload) AS payload_hex, payload_text AS repaired_text, replacements
FROM log WHERE replacements > 0"""

HEARTBEAT_FILTER_AUDIT = f"""WITH {LOG_CTES}
SELECT subscription_id,
       CASE WHEN payload_text = 'dummy' THEN 'heartbeat'
            WHEN payload_text LIKE 'dummy%' THEN if(heartbeat, 'swallowed', 'multiline')
            WHEN regexp_matches(payload_text, '[Dd][Uu][Mm][Mm][Yy]') THEN 'near_miss'
            ELSE 'plain' END AS category,
       count(*) AS row_count, count(DISTINCT message_id) AS message_count, heartbeat AS dropped
FROM log GROUP BY ALL"""

STRIPPED_ATTRIBUTES = f"""WITH {LOG_CTES},
entries AS (
    SELECT subscription_id, unnest(map_keys(attributes)) AS attribute_key, unnest(map_values(attributes)) AS value
    FROM real_log
),
counted AS (SELECT *, count(value) OVER (PARTITION BY attribute_key, value) AS uses FROM entries)
SELECT attribute_key, count(*) AS row_count, count(DISTINCT subscription_id) AS subscription_count,
       count(DISTINCT value) AS distinct_values, first(value ORDER BY uses DESC, value) AS top_value
FROM counted GROUP BY ALL"""

RECONCILED_FORWARDING = f"""WITH {LOG_CTES}, {_READERS_CTE},
pairs AS (
    SELECT u.subscription_id AS upstream_id, d.subscription_id AS downstream_id
    FROM readers u JOIN readers d ON d.topic_id = u.forward_topic_id AND d.subscription_id <> u.subscription_id
),
judged AS (
    SELECT upstream_id, downstream_id, u.arrival_us, NOT EXISTS (
        SELECT 1 FROM log d
        WHERE d.subscription_id = downstream_id AND d.payload_text = u.payload_text
          AND d.publish_us BETWEEN u.arrival_us AND u.arrival_us + 60000000
    ) AS lost
    FROM pairs LEFT JOIN real_log u ON u.subscription_id = upstream_id
)
SELECT upstream_id, downstream_id, count(arrival_us) AS forwarded_rows,
       count(arrival_us) FILTER (lost) AS unmatched_rows, min(arrival_us) FILTER (lost) AS first_unmatched_us
FROM judged GROUP BY ALL"""

REDELIVERY_REPORT = """
WITH per_message AS (
    SELECT subscription_id, message_id, count(*) AS n, count(DISTINCT arrival_ts) AS deliveries,
           epoch_us(max(arrival_ts)) - epoch_us(min(arrival_ts)) AS spread
    FROM messages GROUP BY ALL
)
SELECT subscription_id, sum(n)::BIGINT AS row_count, sum(deliveries)::BIGINT AS delivery_count,
       count(*) AS message_count, count(*) FILTER (deliveries > 1) AS redelivered_messages,
       max(deliveries) AS max_deliveries, max(spread) AS max_spread_micros
FROM per_message GROUP BY ALL"""

MISSING_DELIVERIES = f"""WITH {_READERS_CTE},
on_topic AS (
    SELECT topic_id, message_id, count(DISTINCT subscription_id) AS received_by,
           epoch_us(min(arrival_ts)) AS first_arrival_us
    FROM messages JOIN readers USING (subscription_id) GROUP BY ALL
)
SELECT subscription_id, message_id, topic_id, received_by, first_arrival_us
FROM on_topic JOIN readers USING (topic_id) ANTI JOIN messages USING (subscription_id, message_id)"""

BACKLOG_PEAKS = """
WITH waits AS (
    SELECT subscription_id, epoch_us(publish_ts) AS start_us, epoch_us(arrival_ts) AS end_us FROM messages
    QUALIFY row_number() OVER (PARTITION BY subscription_id, message_id ORDER BY arrival_ts) = 1
),
edges AS (
    SELECT subscription_id, unnest([start_us, end_us]) AS at_us, unnest([1, -1]) * (start_us < end_us)::INTEGER AS step
    FROM waits
),
levels AS (
    SELECT subscription_id, at_us, sum(sum(step)) OVER w AS backlog, lead(at_us) OVER w - at_us AS lasts
    FROM edges GROUP BY subscription_id, at_us WINDOW w AS (PARTITION BY subscription_id ORDER BY at_us)
)
SELECT subscription_id, max(backlog)::BIGINT AS peak_backlog,
       first(at_us ORDER BY backlog DESC, at_us) FILTER (backlog > 0) AS peak_us,
       coalesce(sum(lasts) FILTER (backlog > 0), 0)::BIGINT AS backlog_micros
FROM levels GROUP BY ALL"""

LATENESS_PROFILE = """
WITH judged AS (
    SELECT subscription_id, max(epoch_us(publish_ts)) OVER (
               PARTITION BY subscription_id ORDER BY epoch_us(arrival_ts)
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) - epoch_us(publish_ts) AS lateness
    FROM messages
)
SELECT subscription_id, allowed_seconds, count(*) FILTER (lateness > allowed_seconds::BIGINT * 1000000) AS late_rows,
       late_rows / count(*) AS late_share
FROM (SELECT *, unnest([0, 5, 60, 600, 3600]) AS allowed_seconds FROM judged)
GROUP BY subscription_id, allowed_seconds"""

_MONITORS_CTE = "monitors AS (FROM subscriptions WHERE signal_topic_id IS NOT NULL OR forward_topic_id IS NOT NULL)"

MONITOR_COVERAGE_GAPS = f"""WITH {_MONITORS_CTE},
runs AS (
    SELECT subscription_id, started_ts, coalesce(stopped_ts, (
        SELECT min(started_ts) FROM job_runs n WHERE n.subscription_id = r.subscription_id AND started_ts > r.started_ts
    )) AS ended_ts
    FROM job_runs r
),
instants AS (
    SELECT subscription_id, unnest([started_ts, ended_ts, (SELECT min(started_ts) FROM runs)]) AS ts FROM runs
    UNION SELECT subscription_id, (SELECT min(started_ts) FROM runs) FROM monitors
),
kinds AS (
    SELECT *, (
        SELECT CASE count(*) WHEN 0 THEN 'gap' WHEN 1 THEN 'covered' ELSE 'overlap' END FROM runs r
        WHERE r.subscription_id = i.subscription_id AND started_ts <= ts AND coalesce(ts < ended_ts, true)
    ) AS kind
    FROM instants i WHERE ts >= (SELECT min(started_ts) FROM runs)
),
turns AS (FROM kinds QUALIFY kind IS DISTINCT FROM lag(kind) OVER (PARTITION BY subscription_id ORDER BY ts)),
stretches AS (SELECT *, lead(ts) OVER (PARTITION BY subscription_id ORDER BY ts) AS next_ts FROM turns)
SELECT subscription_id, epoch_us(ts) AS start_us, epoch_us(next_ts) AS end_us, kind, (
           SELECT count(DISTINCT message_id) FROM messages m
           WHERE m.subscription_id = s.subscription_id AND publish_ts >= ts AND coalesce(publish_ts < next_ts, true)
       ) AS published_messages
FROM stretches s WHERE kind != 'covered'
"""

SETTINGS_FINDINGS = f"""WITH {_MONITORS_CTE},
pairs AS (
    SELECT m.subscription_id, c.subscription_id AS cause_id, m.subscription_id = c.subscription_id AS own, unnest([
        CASE WHEN own AND m.delay_seconds < 1 THEN 'bad_delay' END,
        CASE WHEN own AND t.topic_id IS NULL THEN 'no_topic' END,
        CASE WHEN own AND s.topic_id IS NULL THEN 'no_signal_topic' END,
        CASE WHEN own AND m.forward_topic_id = m.topic_id THEN 'forwards_to_itself' END,
        CASE WHEN NOT own AND c.topic_id = m.topic_id THEN 'hears_heartbeats' END,
        CASE WHEN c.signal_topic_id = m.topic_id THEN 'hears_signals' END
    ]) AS finding
    FROM monitors m
    JOIN monitors c ON m.subscription_id = c.subscription_id OR m.topic_id IN (c.topic_id, c.signal_topic_id)
    LEFT JOIN topics t ON t.topic_id = m.topic_id LEFT JOIN topics s ON s.topic_id = m.signal_topic_id
)
SELECT subscription_id, finding, count(*) AS cause_count, min(cause_id) AS first_cause_id
FROM pairs WHERE finding IS NOT NULL GROUP BY ALL"""
