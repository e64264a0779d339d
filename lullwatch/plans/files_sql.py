"""DuckDB reference queries for the jobs in ``files``."""

from lullwatch.plans.common_sql import (
    LOG_CTES,
    VALID_LINES_CTES,
    build_pane_ctes,
    period_start_sql,
)

WINDOW_LABELS = f"WITH {VALID_LINES_CTES} SELECT line_id, sink_id, window_start_us, window_end_us, label FROM valid"

WINDOW_FILE_MANIFEST = f"""WITH {VALID_LINES_CTES},
named AS (
    SELECT sink_id, window_start_us, window_end_us, ((line_id % n + n) % n)::INTEGER AS shard, n AS num_shards,
           regexp_replace(prefix, '[^/]*$', '') AS folder, label,
           label || '-' || shard || '-of-' || n || suffix AS file_name
    FROM valid
)
SELECT *, count(*) AS row_count FROM named GROUP BY ALL"""

FILE_NAME_COLLISIONS = f"""WITH {VALID_LINES_CTES},
ranked AS (
    SELECT sink_id, prefix || times || '-0-of-' || n || suffix AS first_path,
           dense_rank() OVER (
               PARTITION BY first_path ORDER BY window_end_us DESC, window_start_us DESC, sink_id DESC
           ) AS age
    FROM valid
)
SELECT first_path, max(age) AS file_sets, count(DISTINCT sink_id) AS sink_count, count(*) AS row_count,
       count(*) FILTER (age > 1) AS rows_at_risk
FROM ranked GROUP BY ALL HAVING file_sets > 1"""

WINDOW_COVERAGE_GAPS = f"""WITH {VALID_LINES_CTES},
windows AS (SELECT DISTINCT sink_id, window_start_us, window_end_us FROM valid),
bounds AS (SELECT DISTINCT sink_id, unnest([window_start_us, window_end_us]) AS at_us FROM windows),
kinds AS (
    SELECT sink_id, at_us, (
        SELECT CASE count(*) WHEN 0 THEN 'gap' WHEN 1 THEN 'covered' ELSE 'overlap' END FROM windows w
        WHERE w.sink_id = b.sink_id AND window_start_us <= at_us AND at_us < window_end_us
    ) AS kind
    FROM bounds b
),
turns AS (SELECT * FROM kinds QUALIFY kind IS DISTINCT FROM lag(kind) OVER (PARTITION BY sink_id ORDER BY at_us))
SELECT sink_id, at_us AS start_us, lead(at_us) OVER (PARTITION BY sink_id ORDER BY at_us) AS end_us, kind
FROM turns QUALIFY kind <> 'covered' AND end_us IS NOT NULL"""

ARCHIVED_PAYLOAD_FILES = f"""WITH {LOG_CTES},
placed AS (
    SELECT {period_start_sql("arrival_us", 3600)} AS window_start_us, ((message_id % 3 + 3) % 3)::INTEGER AS shard,
           hour(make_timestamp(window_start_us)) AS h, payload_text
    FROM real_log
)
SELECT window_start_us, shard, printf('out-%02d:00-%02d:00-%d-of-3', h, (h + 1) % 24, shard) AS file_name,
       sum(len(string_split(payload_text, chr(10))))::BIGINT AS line_count,
       sum(strlen(payload_text) + 1)::BIGINT AS byte_count
FROM placed GROUP BY ALL"""

MERGED_WINDOWS = f"""WITH {VALID_LINES_CTES},
once AS (SELECT DISTINCT *, arrival_us >= window_end_us AS late FROM valid)
SELECT sink_id, window_start_us, window_end_us, count(*) FILTER (NOT late) AS on_time_rows,
       count(*) FILTER (late) AS late_rows,
       count(DISTINCT make_timestamp(arrival_us)::DATE) FILTER (late) AS revisions, sum(size)::BIGINT AS byte_count
FROM once GROUP BY ALL"""

# Each query below omits the one column that depends on shard assignment.

SHARD_COUNTS = f"""WITH {VALID_LINES_CTES}
SELECT line_id, sink_id, window_start_us, window_end_us,
       if(num_shards > 0, num_shards, ceil(count(*) OVER in_window / 500)::INTEGER) AS num_shards
FROM valid WINDOW in_window AS (PARTITION BY sink_id, window_start_us, window_end_us)"""

WRITTEN_LINES = f"""WITH {VALID_LINES_CTES}
SELECT sink_id, window_start_us, window_end_us, label, unnest(lines) AS line FROM valid"""

COMPLETE_WINDOW_SIZES = f"""WITH {VALID_LINES_CTES}
SELECT sink_id, window_start_us, window_end_us, sum(len(lines))::BIGINT AS line_count, sum(size)::BIGINT AS byte_count
FROM valid
WHERE arrival_us < window_end_us + 600000000
  AND window_end_us + 600000000 <= (SELECT epoch_us(max(arrival_ts)) FROM window_lines)
GROUP BY ALL"""

_LINE_PANE_CTES = build_pane_ctes(
    "SELECT *, [sink_id, window_start_us, window_end_us] AS stream, 3600000000 AS delay FROM valid"
)

FIRED_PANE_SIZES = f"""WITH RECURSIVE {VALID_LINES_CTES}, {_LINE_PANE_CTES}
SELECT sink_id, window_start_us, window_end_us, pane_number - 1 AS pane_index, pane_open_us,
       regexp_replace(prefix, '[^/]*$', '') AS folder, sum(len(lines))::BIGINT AS line_count,
       sum(size)::BIGINT AS byte_count
FROM paned WHERE pane_close_us <= (SELECT max(epoch_us(arrival_ts)) FROM window_lines) GROUP BY ALL"""
