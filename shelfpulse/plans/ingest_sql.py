"""DuckDB reference queries for ``plans.ingest``."""

from shelfpulse.plans.inputs_sql import (
    MESSAGES_CTE,
    REPAIRED_LINES_CTE,
    EXPORT_LINES_CTE,
    VIEWS_CTE,
    parse_timestamp_sql,
)

PUBLISH_VIEW_MESSAGES = f"""
WITH {EXPORT_LINES_CTE}
SELECT *, to_json(published)::VARCHAR AS message FROM published"""

FILES_TO_LEADERBOARD = f"""
WITH {EXPORT_LINES_CTE},
seen AS (
    SELECT product_id::VARCHAR AS product_id, {parse_timestamp_sql("event_time", " UTC")} AS seen_at
    FROM published
)
SELECT row_number() OVER (ORDER BY count(*) DESC, product_id) AS rank, product_id,
       coalesce(min(product_name), product_id) AS product_name, count(*) AS total_views,
       count(DISTINCT date_trunc('hour', seen_at)) AS num_windows
FROM seen LEFT JOIN product_catalog USING (product_id)
WHERE seen_at IS NOT NULL GROUP BY product_id QUALIFY rank <= 8"""

CSV_EVENT_INGEST = f"WITH {EXPORT_LINES_CTE} SELECT * FROM sound"

DAMAGED_CSV_REPAIR = f"WITH {REPAIRED_LINES_CTE} SELECT * FROM repaired"

FILE_INGEST_COUNTS = f"""
WITH {EXPORT_LINES_CTE}
SELECT file_name, count(*) AS line_count,
       count(*) FILTER (class = 1) AS empty_lines, count(*) FILTER (class = 2) AS header_lines,
       count(*) FILTER (class = 3) AS malformed_lines, count(*) FILTER (class = 4) AS other_events,
       count(*) FILTER (class = 5) AS unusable_views, count(*) FILTER (class = 6) AS kept_views
FROM (
    SELECT file_name,
           CASE WHEN line_text = '' THEN 1
                WHEN f[1] = 'event_time' THEN 2
                WHEN NOT has_nine THEN 3
                WHEN f[2] IS DISTINCT FROM 'view' THEN 4
                WHEN product_id IS NULL OR category_id IS NULL OR user_id IS NULL THEN 5
                ELSE 6 END AS class
    FROM lines
) GROUP BY file_name"""

CLEAN_VIEW_EVENTS = f"""
WITH {VIEWS_CTE}
SELECT view_date AS event_date, event_time, product_id, category_id, user_id FROM views"""

MESSAGE_DECODE = f"WITH {MESSAGES_CTE} SELECT * EXCLUDE (received_at) FROM messages"

MESSAGE_QUALITY = f"""
WITH {MESSAGES_CTE}
SELECT received_at::DATE AS received_date, count(*) AS messages,
       count(*) FILTER (event_type IS NULL) AS bad_json,
       count(*) FILTER (event_type <> 'view') AS not_view,
       count(*) FILTER (event_type = 'view' AND event_time IS NULL) AS bad_time,
       count(event_time) FILTER (event_type = 'view' AND product_id IS NULL) AS null_key,
       count(event_time) FILTER (event_type = 'view' AND product_id IS NOT NULL) AS counted
FROM messages GROUP BY 1"""

TOPIC_PARTITION_LOAD = """
SELECT msg_partition, count(*) AS messages,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS bytes,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       coalesce(sum(step - 1), 0)::BIGINT AS missing_offsets, max(received_at) AS last_received
FROM (
    SELECT *, msg_offset - lag(msg_offset)
              OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS step
    FROM event_messages
) GROUP BY msg_partition"""
