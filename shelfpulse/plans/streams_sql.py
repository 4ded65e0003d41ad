"""DuckDB SQL queries that reproduce the final results of ``plans.streams``."""

from shelfpulse.plans.inputs_sql import (
    MESSAGES_CTE,
    REPAIRED_LINES_CTE,
    EXPORT_LINES_CTE,
)

_SELECT_COUNTS = "SELECT window_start, window_end, product_id, count(*) AS view_count"

# Matches the output of stream_snapshot_store, excluding updated_at.
STREAMED_COUNTS = f"WITH {MESSAGES_CTE} {_SELECT_COUNTS} FROM streamed GROUP BY ALL"

STREAM_RESTART_RESUME = f"""
WITH {MESSAGES_CTE}
{_SELECT_COUNTS}, count(*) FILTER (received_at < '2024-10-30 20:30:00') AS views_at_stop
FROM streamed GROUP BY ALL"""

STREAM_START_LATEST = f"""
WITH {MESSAGES_CTE},
ends AS (
    SELECT msg_partition, max(msg_offset) AS last_offset FROM event_messages
    WHERE received_at < '2024-10-31 12:30:00' GROUP BY 1
)
{_SELECT_COUNTS} FROM streamed LEFT JOIN ends USING (msg_partition)
WHERE last_offset IS NULL OR msg_offset > last_offset GROUP BY ALL"""

STREAM_CLOSED_WINDOWS = f"""
WITH {MESSAGES_CTE}
{_SELECT_COUNTS} FROM streamed
WHERE window_end <= (SELECT max(event_time) - INTERVAL 10 MINUTE FROM streamed) GROUP BY ALL"""

# One batch per day: a view is dropped if the watermark from two or more batches ago closed its window.
STREAM_LATE_DROP_UPSERT = f"""
WITH {MESSAGES_CTE},
days AS (
    SELECT m.received_at::DATE AS day, max(max(s.event_time)) OVER (
        ORDER BY m.received_at::DATE ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING
    ) - INTERVAL 10 MINUTE AS closed_until
    FROM event_messages m LEFT JOIN streamed s USING (msg_partition, msg_offset) GROUP BY 1
)
{_SELECT_COUNTS} FROM streamed JOIN days ON day = received_at::DATE
WHERE closed_until IS NULL OR window_end > closed_until GROUP BY ALL"""

STREAM_RANKING_CONSOLE = f"""
SELECT *, row_number() OVER (ORDER BY view_count DESC, window_start, product_id) AS rank
FROM ({STREAMED_COUNTS})"""

STREAM_NAMED_LEADERBOARD = f"""
SELECT window_start, row_number() OVER (hour ORDER BY view_count DESC, product_id) AS rank,
       product_id, coalesce(product_name, product_id) AS product_name, view_count,
       (sum(view_count) OVER hour)::BIGINT AS window_views
FROM ({STREAMED_COUNTS}) LEFT JOIN product_catalog USING (product_id)
WINDOW hour AS (PARTITION BY window_start) QUALIFY rank <= 8"""

STREAM_DEDUP_COUNTS = f"""
WITH {MESSAGES_CTE}
{_SELECT_COUNTS}
FROM (SELECT DISTINCT window_start, window_end, event_time, product_id, user_id FROM streamed)
GROUP BY ALL"""

STREAM_VIEW_ALERTS = f"""
WITH {MESSAGES_CTE}
SELECT window_start, product_id, received_at AS reached_at FROM streamed
QUALIFY row_number() OVER (PARTITION BY window_start, product_id ORDER BY received_at) = 5"""

STREAM_SLIDING_COUNTS = f"""
WITH {MESSAGES_CTE},
slid AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, event_time) - to_minutes(unnest(range(0, 60, 10)))
           AS window_start, product_id
    FROM streamed
)
{_SELECT_COUNTS} FROM (SELECT *, window_start + INTERVAL 1 HOUR AS window_end FROM slid) GROUP BY ALL"""

STREAM_USER_VISITS = f"""
WITH {MESSAGES_CTE},
paused AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS pause
    FROM streamed WHERE user_id IS NOT NULL
)
SELECT user_id, min(event_time) AS visit_start, max(event_time) AS last_view, count(*) AS views,
       count(DISTINCT product_id) AS products
FROM (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
              OVER (PARTITION BY user_id ORDER BY event_time) AS visit
    FROM paused
) GROUP BY user_id, visit"""

STREAM_CSV_FOLDER = f"""
WITH {EXPORT_LINES_CTE}, {REPAIRED_LINES_CTE}
{_SELECT_COUNTS} FROM (
    SELECT *, date_trunc('hour', event_time) AS window_start,
           window_start + INTERVAL 1 HOUR AS window_end
    FROM (SELECT * FROM sound UNION ALL SELECT * FROM repaired)
) WHERE event_type = 'view' AND product_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL"""

_NAMED_VIEWS_CTE = f"""{MESSAGES_CTE},
named AS (
    SELECT window_start, product_id, coalesce(product_name, product_id) AS product_name
    FROM streamed LEFT JOIN product_catalog USING (product_id)
)"""

LIVE_STORE_REPORTS = f"""
WITH {_NAMED_VIEWS_CTE},
stored AS (
    SELECT *, count(*) AS views, strftime(window_start, '%H:%M - ')
           || strftime(window_start + INTERVAL 1 HOUR, '%H:%M') AS window_label
    FROM named GROUP BY ALL
),
names AS (SELECT product_name, count(*) AS views FROM named GROUP BY ALL),
ranking AS (
    SELECT product_id, product_name, count(*) AS views,
           row_number() OVER (ORDER BY count(*) DESC, product_id) AS row_no
    FROM named GROUP BY product_id, product_name QUALIFY row_no <= 8
),
lists AS (
    SELECT 'windows' AS report, row_number() OVER (ORDER BY window_start) AS row_no,
           window_start, window_label, sum(views) AS views
    FROM stored GROUP BY window_start, window_label
    UNION ALL BY NAME
    SELECT 'names' AS report, row_number() OVER (ORDER BY product_name) AS row_no, * FROM names
    UNION ALL BY NAME
    SELECT 'ranking' AS report, * FROM ranking
    UNION ALL BY NAME
    SELECT 'shares' AS report, row_number() OVER (ORDER BY views DESC, product_name) AS row_no, *,
           views / sum(views) OVER () AS share
    FROM (SELECT product_name, sum(views) AS views FROM ranking GROUP BY ALL)
    UNION ALL BY NAME
    SELECT 'trend' AS report, row_number() OVER (ORDER BY window_start, product_id) AS row_no, *
    FROM stored
    WHERE product_name IN (SELECT product_name FROM names ORDER BY views DESC, product_name LIMIT 8)
      AND (SELECT count(DISTINCT window_start) > 1 FROM stored)
    UNION ALL BY NAME
    SELECT 'detail' AS report, *,
           row_number() OVER (ORDER BY window_start, views DESC, product_id) AS row_no
    FROM stored
)
SELECT report, row_no, window_start, window_label, product_id, product_name,
       views::BIGINT AS views, share
FROM lists"""

_HOUR_CELLS = ", ".join(
    f"count(*) FILTER (NOT is_folded AND hour(window_start) = {hour})"
    for hour in range(24)
)
FOLDED_STORE_REPORTS = f"""
WITH {_NAMED_VIEWS_CTE}
SELECT product_name, count(*) AS total_views, count(*) FILTER (is_folded) AS folded_views,
       count(DISTINCT window_start::DATE) FILTER (is_folded) AS day_windows,
       count(DISTINCT window_start) FILTER (NOT is_folded) AS hour_windows,
       [{_HOUR_CELLS}] AS cells
FROM (SELECT *, window_start::DATE < max(window_start::DATE) OVER () - 1 AS is_folded FROM named)
GROUP BY product_name"""

LIVE_STORE_REPAIR = f"""
WITH {MESSAGES_CTE}
SELECT window_start, product_id,
       count(*) FILTER (is_early AND received_at >= '2024-11-02 20:20:00') AS views_before,
       count(*) FILTER (is_early) AS views_repaired, count(*) AS view_count
FROM (SELECT *, received_at < '2024-11-02 20:40:00' AS is_early FROM streamed)
GROUP BY window_start, product_id"""
