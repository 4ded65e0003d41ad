"""DuckDB reference queries for ``plans.reports``."""

from shelfpulse.plans.inputs_sql import REPORT_CTE, STORED_CTE

REPORT_LOAD = f"WITH {REPORT_CTE} SELECT * FROM report"

REPORT_WITHOUT_CATALOG = f"""
WITH {STORED_CTE}
SELECT window_start, window_end, product_id, product_id AS product_name, view_count, updated_at,
       window_label
FROM stored"""

REPORT_CSV_EXPORT = f"""
WITH {REPORT_CTE} SELECT window_label, product_id, product_name, view_count FROM report"""

KPIS_BEFORE_FIRST_WRITE = f"""
WITH {REPORT_CTE}
SELECT 'filled' AS stage, coalesce(sum(view_count), 0)::BIGINT AS total_views,
       count(DISTINCT product_id) AS num_products, count(DISTINCT window_start) AS num_windows,
       coalesce((SELECT product_id FROM totals WHERE rank = 1), '—') AS top_product,
       coalesce((SELECT totals.total_views FROM totals WHERE rank = 1), 0) AS top_product_views,
       coalesce(max(updated_at), '—') AS last_updated
FROM stored
UNION ALL SELECT unnest(['missing', 'empty']), 0, 0, 0, '—', 0, '—'"""

REPORT_KPIS = f"""
WITH {REPORT_CTE}
SELECT coalesce(sum(view_count), 0)::BIGINT AS total_views,
       count(DISTINCT product_id) AS num_products, count(DISTINCT window_start) AS num_windows,
       coalesce((SELECT product_name FROM totals WHERE rank = 1), '—') AS top_product,
       coalesce((SELECT totals.total_views FROM totals WHERE rank = 1), 0) AS top_product_views
FROM report"""

KPIS_PER_WINDOW = f"""
WITH {REPORT_CTE}
SELECT window_start, sum(view_count)::BIGINT AS total_views, count(*) AS num_products,
       first(product_id ORDER BY view_count DESC, product_id) AS top_product_id,
       first(product_name ORDER BY view_count DESC, product_id) AS top_product,
       max(view_count) AS top_product_views
FROM report GROUP BY window_start"""

TOP_PRODUCTS = f"WITH {REPORT_CTE} SELECT * FROM totals WHERE rank <= 8"

TOP_SHARE_BY_NAME = f"""
WITH {REPORT_CTE}
SELECT product_name, count(*) AS products, sum(total_views)::BIGINT AS views,
       sum(total_views) / nullif(sum(sum(total_views)) OVER (), 0) AS share
FROM totals WHERE rank <= 8 GROUP BY product_name"""

TOP_PRODUCTS_PER_WINDOW = f"""
WITH {REPORT_CTE}
SELECT *, view_count / nullif(sum(view_count) OVER (PARTITION BY window_start), 0) AS share
FROM (
    SELECT window_start,
           row_number() OVER (PARTITION BY window_start ORDER BY view_count DESC, product_id) rank,
           product_id, product_name, view_count
    FROM report QUALIFY rank <= 8
)"""

TOP_PRODUCTS_PER_LABEL = f"""
WITH {REPORT_CTE}
SELECT window_label,
       row_number() OVER (PARTITION BY window_label ORDER BY sum(view_count) DESC, product_id) rank,
       product_id, product_name, sum(view_count)::BIGINT AS total_views, count(*) AS num_windows
FROM report GROUP BY window_label, product_id, product_name QUALIFY rank <= 8"""

PRODUCT_TOTALS = f"""
WITH {REPORT_CTE}
SELECT *, total_views / nullif(sum(total_views) OVER (), 0) AS share,
       sum(total_views) OVER (ORDER BY rank) / nullif(sum(total_views) OVER (), 0) cumulative_share
FROM totals"""

NAME_TOTALS = f"""
WITH {REPORT_CTE}
SELECT row_number() OVER (ORDER BY product_name) AS list_position, product_name,
       count(DISTINCT product_id) AS products, sum(view_count)::BIGINT AS total_views
FROM report GROUP BY product_name"""

WINDOW_OPTIONS = f"""
WITH {STORED_CTE}
SELECT row_number() OVER (ORDER BY window_start, window_label) AS list_position, window_start,
       window_label, max(updated_at) AS window_updated, max(max(updated_at)) OVER () AS last_updated
FROM stored GROUP BY window_start, window_label"""

WINDOW_DETAIL = f"""
WITH {REPORT_CTE}
SELECT row_number() OVER (ORDER BY view_count DESC, product_id) AS row_no, window_start,
       window_label, product_id, product_name, view_count
FROM report WHERE window_start = (SELECT max(window_start) FROM report)"""

_HAS_MULTIPLE_WINDOWS = "(SELECT count(DISTINCT window_start) > 1 FROM report)"
_TREND_SQL = f"""
SELECT name_rank, product_name, window_start, product_id, view_count
FROM report JOIN (
    SELECT product_name, row_number() OVER (ORDER BY sum(view_count) DESC, product_name) name_rank
    FROM report GROUP BY product_name
) USING (product_name)
WHERE name_rank <= 8 AND {_HAS_MULTIPLE_WINDOWS}"""

TREND_SERIES_TOP = f"WITH {REPORT_CTE} {_TREND_SQL}"

_DASHBOARD_SUMMARY_SQL = f"""
ranking AS (SELECT sum(view_count) AS n FROM chosen GROUP BY product_id ORDER BY n DESC LIMIT 8),
measures(name, row_count, views) AS (
    SELECT 'kpis', 1, sum(view_count) FROM chosen
    UNION ALL SELECT 'ranking', count(*), sum(n) FROM ranking
    UNION ALL SELECT 'trend', count(*), sum(view_count) FROM ({_TREND_SQL})
    UNION ALL SELECT 'heatmap', count(DISTINCT product_name), sum(view_count)
              FROM report WHERE {_HAS_MULTIPLE_WINDOWS}
    UNION ALL SELECT 'detail', count(*), sum(view_count) FROM chosen
)
SELECT name AS report, row_count, coalesce(views, 0)::BIGINT AS views,
       (SELECT coalesce(max(updated_at), '—') FROM stored) AS last_updated
FROM measures"""

DASHBOARD_REFRESH = (
    f"WITH {REPORT_CTE}, chosen AS (SELECT * FROM report), {_DASHBOARD_SUMMARY_SQL}"
)

DASHBOARD_NEWEST_WINDOW = f"""
WITH {REPORT_CTE},
chosen AS (SELECT * FROM report WHERE window_start = (SELECT max(window_start) FROM report)),
{_DASHBOARD_SUMMARY_SQL}"""

_GRID_CTE = """
grid AS (
    SELECT product_name, window_start, coalesce(sum(view_count), 0)::BIGINT AS views
    FROM (
        SELECT product_name, unnest((SELECT list(DISTINCT window_start) FROM report)) window_start
        FROM (SELECT DISTINCT product_name FROM report)
    ) LEFT JOIN report USING (product_name, window_start)
    GROUP BY ALL
)"""

TREND_SERIES_CHOSEN = f"""
WITH {REPORT_CTE}, {_GRID_CTE}
SELECT * FROM grid WHERE product_name IN (
    'Velmuri steel kettle 1.7 l', 'Oskavo linen throw', 'quolira desk lamp', '7650118',
    'No such product'
)"""

HEATMAP_ALL_WINDOWS = f"""
WITH {REPORT_CTE}, {_GRID_CTE}
SELECT product_name, sum(views)::BIGINT AS total_views, list(views ORDER BY window_start) AS cells
FROM grid GROUP BY product_name"""

_HOUR_CELLS = ", ".join(
    f"sum(if(hour(window_start) = {hour}, view_count, 0))::BIGINT AS h{hour:02d}"
    for hour in range(24)
)

HEATMAP_HOUR_OF_DAY = (
    f"WITH {REPORT_CTE} SELECT product_name, {_HOUR_CELLS} FROM report GROUP BY 1"
)
