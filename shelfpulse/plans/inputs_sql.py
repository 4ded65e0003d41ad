"""Common table expressions shared by the DuckDB reference queries."""


def parse_timestamp_sql(expr: str, suffix: str = "") -> str:
    """Build SQL that strictly parses ``yyyy-MM-dd HH:mm:ss<suffix>``, yielding null if invalid."""
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}{suffix}') AND {expr} NOT LIKE '0000%'
        THEN TRY_CAST(left({expr}, 19) AS TIMESTAMP) END"""


def _parse_integer_sql(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '[+-]?\d+') THEN TRY_CAST({expr} AS BIGINT) END"


_DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

EVENTS_CTE = f"""
logged AS (
    SELECT * FROM (
        SELECT * REPLACE ({parse_timestamp_sql("event_time", " UTC")} AS event_time) FROM shop_events
    ) WHERE event_time IS NOT NULL AND product_id IS NOT NULL
)"""

VIEWS_CTE = f"""{EVENTS_CTE},
views AS (
    SELECT *, date_trunc('hour', event_time) AS window_start, event_time::DATE AS view_date
    FROM logged WHERE event_type = 'view'
),
hourly AS (
    SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, product_id,
           count(*) AS view_count
    FROM views GROUP BY ALL
)"""

MESSAGES_CTE = f"""
texts AS (
    SELECT *, try(decode(msg_value)) AS utf8, if(json_valid(utf8), utf8, NULL) AS doc
    FROM event_messages
),
messages AS (
    SELECT msg_partition, msg_offset, received_at,
           {parse_timestamp_sql("(doc ->> '$.event_time')", " UTC")} AS event_time,
           doc ->> '$.event_type' AS event_type,
           doc ->> '$.product_id' AS product_id,
           doc ->> '$.user_id' AS user_id
    FROM texts
),
streamed AS (
    SELECT *, date_trunc('hour', event_time) AS window_start,
           date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end
    FROM messages
    WHERE event_type = 'view' AND event_time IS NOT NULL AND product_id IS NOT NULL
)"""

STORED_CTE = f"""
parsed AS (
    SELECT *, {parse_timestamp_sql("window_start")} AS starts, {parse_timestamp_sql("window_end")} AS ends,
           CASE WHEN regexp_full_match(view_count, ' *{_DECIMAL_PATTERN} *')
                THEN TRY_CAST(view_count AS DOUBLE) END AS number,
           coalesce({_parse_integer_sql("trim(view_count, ' ')")}, TRY_CAST(trunc(number) AS BIGINT)) AS whole
    FROM view_snapshot
),
stored AS (
    SELECT starts AS window_start, ends AS window_end, product_id,
           coalesce(whole, 0) AS view_count, updated_at,
           strftime(starts, '%H:%M') || ' - ' || strftime(ends, '%H:%M') AS window_label
    FROM parsed WHERE starts IS NOT NULL AND ends IS NOT NULL
)"""

REPORT_CTE = f"""{STORED_CTE},
report AS (
    SELECT window_start, window_end, product_id, coalesce(product_name, product_id) AS product_name,
           view_count, updated_at, window_label
    FROM stored LEFT JOIN product_catalog USING (product_id)
),
totals AS (
    SELECT row_number() OVER (ORDER BY sum(view_count) DESC, product_id) AS rank,
           product_id, product_name, sum(view_count)::BIGINT AS total_views
    FROM report GROUP BY product_id, product_name
)"""

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",][^,]*|)'


def _csv_lines_cte(cte_name: str, records_sql: str) -> str:
    """Build a CTE that splits a query's ``record`` column into the list ``f`` and typed columns."""
    return f"""
{cte_name} AS (
    SELECT *, {_parse_integer_sql("f[3]")} AS product_id, {_parse_integer_sql("f[4]")} AS category_id,
           {_parse_integer_sql("f[8]")} AS user_id,
           CASE WHEN regexp_full_match(f[7], '{_DECIMAL_PATTERN}') AND isfinite(TRY_CAST(f[7] AS DOUBLE))
                THEN TRY_CAST(f[7] AS DOUBLE) END AS price
    FROM (
        SELECT *, regexp_full_match(record, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN}){{8}}') AS has_nine,
               [nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')
                FOR x IN regexp_extract_all(record || ',', '{_CSV_FIELD_PATTERN},', 1)] AS f
        FROM ({records_sql})
    )
)"""


def _accepted_events_cte(cte_name: str, source_cte: str, timestamp_expr: str) -> str:
    return f"""
{cte_name} AS (
    SELECT {timestamp_expr} AS event_time, f[2] AS event_type, product_id, category_id,
           f[5] AS category_code, f[6] AS brand, price, user_id, f[9] AS user_session
    FROM {source_cte}
    WHERE has_nine AND f[1] IS DISTINCT FROM 'event_time'
      AND (f[3] IS NULL) = (product_id IS NULL) AND (f[4] IS NULL) = (category_id IS NULL)
      AND (f[7] IS NULL) = (price IS NULL) AND (f[8] IS NULL) = (user_id IS NULL)
)"""


_EXPORT_RECORDS_SQL = (
    r"SELECT *, regexp_replace(line_text, '\r$', '') AS record FROM export_lines"
)
EXPORT_LINES_CTE = f"""{_csv_lines_cte("lines", _EXPORT_RECORDS_SQL)},
{_accepted_events_cte("sound", "lines", parse_timestamp_sql("f[1]", " UTC"))},
published AS (
    SELECT coalesce(f[1], 'nan') AS event_time, f[2] AS event_type, product_id, category_id, user_id
    FROM lines
    WHERE has_nine AND f[2] = 'view'
      AND product_id IS NOT NULL AND category_id IS NOT NULL AND user_id IS NOT NULL
)"""

_DAMAGED_RECORDS_SQL = r"""
    SELECT replace(regexp_extract(line_text, '^"(.*)"\r?$', 1), '""', '"') AS record
    FROM damaged_lines"""
_DAY_FIRST_TIME_EXPR = r"""CASE
    WHEN regexp_full_match(f[1], '\d\d?/\d\d?/\d\d\t([01]\d|2[0-3]):[0-5]\d:[0-5]\d\tUTC')
    THEN try_strptime(regexp_replace(f[1], '(\d\d)\t(.*)\tUTC', '20\1 \2'), '%d/%m/%Y %H:%M:%S')
    END"""
REPAIRED_LINES_CTE = f"""{_csv_lines_cte("unwrapped", _DAMAGED_RECORDS_SQL)},
{_accepted_events_cte("repaired", "unwrapped", _DAY_FIRST_TIME_EXPR)}"""
