"""Common table expressions shared by the DuckDB reference queries.

The queries prioritize readability over performance and share no logic with the Spark code.
"""

from __future__ import annotations

# Regexes over hex-encoded UTF-8: match a valid byte sequence, or the longest prefix of an incomplete one.
_CONTINUATION_BYTE = "[89AB]."
_THREE_BYTE_PREFIX = f"(?:E0[AB].|E[1-9ABCEF]{_CONTINUATION_BYTE}|ED[89].)"
_FOUR_BYTE_PREFIX = f"(?:F0[9AB].|F[123]{_CONTINUATION_BYTE}|F48.)"
_VALID_UTF8_SEQUENCE = f"[0-7].|(?:C[2-9A-F]|D.){_CONTINUATION_BYTE}|{_THREE_BYTE_PREFIX}{_CONTINUATION_BYTE}|{_FOUR_BYTE_PREFIX}{_CONTINUATION_BYTE}{_CONTINUATION_BYTE}"
_INVALID_UTF8_SEQUENCE = (
    f"{_THREE_BYTE_PREFIX}|{_FOUR_BYTE_PREFIX}(?:{_CONTINUATION_BYTE})?|.."
)

HEARTBEAT_PATTERN = r"dummy[^\n\r\x{85}\x{2028}\x{2029}]*"

LOG_CTES = f"""
split AS (
    SELECT *, CASE WHEN NOT regexp_full_match(hex(payload), '(?:{_VALID_UTF8_SEQUENCE})*')
                   THEN regexp_extract_all(hex(payload), '{_VALID_UTF8_SEQUENCE}|{_INVALID_UTF8_SEQUENCE}') END AS pieces
    FROM messages
),
decoded AS (
    SELECT * EXCLUDE (pieces),
           len([p FOR p IN pieces IF NOT regexp_full_match(p, '{_VALID_UTF8_SEQUENCE}')]) AS replacements,
           decode(coalesce(
               unhex(array_to_string([if(regexp_full_match(p, '{_VALID_UTF8_SEQUENCE}'), p, 'EFBFBD') FOR p IN pieces], '')),
               payload,
               ''::BLOB
           )) AS payload_text
    FROM split
),
log AS MATERIALIZED (
    SELECT *, epoch_us(arrival_ts) AS arrival_us, epoch_us(publish_ts) AS publish_us,
           coalesce(octet_length(payload), 0) AS size,
           regexp_full_match(payload_text, '{HEARTBEAT_PATTERN}') AS heartbeat
    FROM decoded
),
real_log AS (SELECT * FROM log WHERE NOT heartbeat)"""

LATEST_ARRIVAL_US = "(SELECT max(arrival_us) FROM log)"

VALID_LINES_CTES = """
valid AS (
    SELECT line_id, sink_id, line_text, num_shards, epoch_us(arrival_ts) AS arrival_us,
           epoch_us(time_window.start_ts) AS window_start_us, epoch_us(time_window.end_ts) AS window_end_us,
           greatest(num_shards, 1) AS n, coalesce(filename_prefix, '') AS prefix, coalesce(file_suffix, '') AS suffix,
           strftime(make_timestamp(window_start_us), '-%H:%M')
               || strftime(make_timestamp(window_end_us), '-%H:%M') AS times,
           string_split(prefix, '/')[-1] || times AS label,
           string_split(line_text, chr(10)) AS lines, strlen(line_text) + 1 AS size
    FROM window_lines JOIN file_sinks USING (sink_id)
    WHERE line_text IS NOT NULL AND time_window.start_ts < time_window.end_ts
)"""


def period_start_sql(micros_expr: str, seconds: int) -> str:
    """Return SQL that floors ``micros_expr`` (epoch microseconds) to the start of its ``seconds``-long period."""
    return f"({micros_expr} - ({micros_expr} % {seconds}000000 + {seconds}000000) % {seconds}000000)"


def build_pane_ctes(source_query: str) -> str:
    """Build the ``paned`` and ``panes`` CTEs from a query with ``stream``, ``delay`` and ``arrival_us`` columns."""
    return f"""
streams AS MATERIALIZED ({source_query}),
instants AS (SELECT DISTINCT stream, delay, arrival_us FROM streams),
successors AS MATERIALIZED (
    SELECT a.stream, a.delay, a.arrival_us AS pane_open_us, b.arrival_us AS next_us
    FROM instants a ASOF JOIN instants b
      ON a.stream = b.stream AND a.delay = b.delay AND a.arrival_us + a.delay <= b.arrival_us
),
openings(stream, delay, pane_number, pane_open_us) AS (
    SELECT stream, delay, 1::BIGINT, min(arrival_us) FROM instants GROUP BY stream, delay
    UNION ALL
    SELECT stream, delay, pane_number + 1, next_us FROM openings JOIN successors USING (stream, delay, pane_open_us)
),
paned AS MATERIALIZED (
    SELECT s.*, pane_number, pane_open_us, pane_open_us + s.delay AS pane_close_us
    FROM streams s ASOF JOIN openings o ON s.stream = o.stream AND s.delay = o.delay AND arrival_us >= pane_open_us
),
panes AS (
    SELECT stream, delay, pane_number, pane_open_us, pane_close_us, count(*) AS message_count FROM paned GROUP BY ALL
)"""


WHOLE_LOG_PANE_CTES = f"{LOG_CTES}, " + build_pane_ctes(
    "SELECT *, 0 AS stream, 5000000 AS delay FROM log"
)

SUBSCRIPTION_PANE_CTES = f"{LOG_CTES}, " + build_pane_ctes("""
    SELECT *, subscription_id AS stream, coalesce(delay_seconds, 5)::BIGINT * 1000000 AS delay
    FROM log LEFT JOIN subscriptions USING (subscription_id) WHERE delay > 0""")
