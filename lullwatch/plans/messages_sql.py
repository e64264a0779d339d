"""DuckDB reference queries for the jobs in ``messages``."""

from lullwatch.plans.common_sql import LOG_CTES

DECODED_PAYLOADS = f"""WITH {LOG_CTES}
SELECT message_id, subscription_id, arrival_us, payload_text, length(payload_text) AS char_count FROM log"""

REAL_TEXTS = f"WITH {LOG_CTES} SELECT message_id, subscription_id, arrival_us, payload_text FROM real_log"

ENCODED_MESSAGES = "SELECT subscription_id, message_id, hex(encode(payload_text)) AS payload_hex FROM stored_payloads"

RECORDED_MESSAGES = """
SELECT message_id, subscription_id, epoch_us(publish_ts) AS publish_us, epoch_us(arrival_ts) AS arrival_us,
       hex(payload) AS payload_hex,
       list_sort([e.key || '=' || coalesce(e.value, '') FOR e IN map_entries(attributes)]) AS attribute_pairs
FROM messages"""

PUBLISHED_TEXTS = """
SELECT producer, message_id, strlen(text) AS payload_bytes, sha256(text) AS payload_sha256
FROM (
    SELECT 'documents' AS producer, doc_id AS message_id, text FROM documents
    UNION ALL SELECT 'window_lines', line_id, line_text FROM window_lines
)
WHERE text IS NOT NULL"""

BRANCH_TOTALS = f"""WITH {LOG_CTES},
branches AS (SELECT *, unnest(['raw', 'text', 'count']) AS branch, unnest([size, strlen(payload_text), 0]) AS stored
             FROM log)
SELECT branch, subscription_id, count(*) AS row_count, sum(stored)::BIGINT AS byte_count,
       max(arrival_us) AS last_arrival_us
FROM branches GROUP BY ALL"""

FORWARDED_PAYLOADS = f"""WITH {LOG_CTES}
SELECT message_id, subscription_id, arrival_us, hex(encode(payload_text)) AS payload_hex FROM real_log"""

FIRST_DELIVERIES = f"""WITH {LOG_CTES}
SELECT subscription_id, message_id, arrival_us, payload_text FROM real_log
QUALIFY row_number() OVER (PARTITION BY subscription_id, message_id ORDER BY arrival_us) = 1"""

IMPORTED_DUMP_LINES = r"""
WITH objects AS (
    SELECT *, CASE WHEN json_valid(raw_line) THEN CASE WHEN json_type(raw_line) = 'OBJECT' THEN raw_line END END AS doc
    FROM dump_lines
),
checked AS (
    SELECT *, (doc ->> 'messageId') AS id, (doc ->> 'publishTime') AS stamp, coalesce(doc ->> 'data', '') AS data,
           CASE WHEN doc IS NULL THEN 'bad_json'
                WHEN NOT regexp_full_match(coalesce(id, ''), '[0-9]{1,18}') THEN 'bad_id'
                WHEN try_cast(stamp AS TIMESTAMP) IS NULL
                  OR NOT regexp_full_match(stamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?Z')
                THEN 'bad_time'
                WHEN NOT regexp_full_match(data, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
                  OR json_type(doc, '$.data') NOT IN ('VARCHAR', 'NULL')
                THEN 'bad_data'
                ELSE 'ok' END AS status
    FROM objects
)
SELECT dump_line_id, subscription_id, status,
       CASE WHEN status = 'ok' THEN id::BIGINT END AS message_id,
       CASE WHEN status = 'ok' THEN epoch_us(stamp::TIMESTAMP) END AS publish_us,
       CASE WHEN status = 'ok' THEN hex(from_base64(data)) END AS payload_hex,
       CASE WHEN status = 'ok' THEN coalesce(list_unique(json_keys(doc, '$.attributes')), 0)::INTEGER END
           AS attribute_count
FROM checked"""

LOADED_PAYLOAD_TABLE = f"""WITH {LOG_CTES},
seen AS (
    SELECT subscription_id, message_id, arg_min(payload_text, arrival_us) AS first_text,
           min(arrival_us) AS first_us, max(arrival_us) AS last_us
    FROM real_log GROUP BY ALL
)
SELECT subscription_id, message_id, coalesce(payload_text, first_text) AS payload_text,
       least(epoch_us(first_arrival_ts), first_us) AS first_arrival_us,
       greatest(epoch_us(last_arrival_ts), last_us) AS last_arrival_us
FROM stored_payloads FULL JOIN seen USING (subscription_id, message_id)"""

LOADED_JSON_PAYLOADS = f"""WITH {LOG_CTES},
objects AS (
    SELECT *, CASE WHEN coalesce(replacements, 0) = 0 AND json_valid(payload_text)
                   THEN CASE WHEN json_type(payload_text) = 'OBJECT' THEN payload_text END END AS doc
    FROM real_log
),
judged AS (
    SELECT *, CASE WHEN json_type(doc, '$.unit') = 'VARCHAR' AND json_type(doc, '$.ok') = 'BOOLEAN'
                    AND json_type(doc, '$.reading') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    AND isfinite(try_cast(doc ->> 'reading' AS DOUBLE)) THEN doc END AS fitting
    FROM objects
)
SELECT message_id, subscription_id, arrival_us,
       CASE WHEN doc IS NULL THEN 'not_json' WHEN fitting IS NULL THEN 'bad_fields' ELSE 'loaded' END AS status,
       (fitting ->> 'unit') AS unit, (fitting ->> 'reading')::DOUBLE AS reading, (fitting ->> 'ok')::BOOLEAN AS ok
FROM judged"""
