"""DuckDB reference queries for ``plans.snapshots``."""

from shelfpulse.plans.inputs_sql import STORED_CTE, VIEWS_CTE

# Expected output of snapshot_replace, excluding the updated_at column.
LAST_BATCH = """
SELECT DISTINCT window_start, window_end, product_id, view_count, run_id, batch_id
FROM (SELECT * FROM sink_batches QUALIFY rank() OVER (ORDER BY run_id DESC, batch_id DESC) = 1)
WHERE product_id IS NOT NULL"""

SNAPSHOT_UPSERT = f"""
WITH {STORED_CTE}
SELECT strftime(window_start, '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(window_end, '%Y-%m-%d %H:%M:%S') AS window_end,
       product_id, view_count, run_id, batch_id
FROM (SELECT * FROM stored UNION ALL BY NAME SELECT * FROM sink_batches) AS writes
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY writes.window_start, product_id ORDER BY run_id DESC NULLS LAST, batch_id DESC
) = 1"""

CATALOG_UPSERT = """
SELECT product_id, if(u.update_id IS NULL, c.product_name, u.product_name) AS product_name,
       u.update_id,
       CASE WHEN u.update_id IS NULL THEN 'kept'
            WHEN c.product_id IS NULL THEN 'inserted' ELSE 'replaced' END AS action
FROM product_catalog c FULL JOIN (
    SELECT * FROM catalog_updates WHERE product_id IS NOT NULL
    QUALIFY update_id = max(update_id) OVER (PARTITION BY product_id)
) u USING (product_id)"""

SNAPSHOT_ROLLBACK_LOG = """
WITH batches AS (
    SELECT run_id, batch_id, row_number() OVER (ORDER BY run_id, batch_id) AS turn,
           count(*) AS n, sum(view_count)::BIGINT AS views, count(*) = count(product_id) AS written
    FROM (SELECT DISTINCT * FROM sink_batches) GROUP BY run_id, batch_id
)
SELECT b.run_id, b.batch_id, b.n AS batch_rows, if(b.written, 'written', 'refused') AS status,
       v.run_id AS visible_run_id, v.batch_id AS visible_batch_id,
       coalesce(v.n, 0) AS visible_rows, coalesce(v.views, 0) AS visible_views
FROM batches b ASOF LEFT JOIN (SELECT * FROM batches WHERE written) v ON b.turn >= v.turn"""

SNAPSHOT_VERSION_CHANGES = """
WITH versions AS (
    SELECT run_id, batch_id, row_number() OVER (ORDER BY run_id, batch_id) AS turn
    FROM sink_batches GROUP BY run_id, batch_id
),
content AS (
    SELECT DISTINCT turn, window_start, product_id, view_count
    FROM sink_batches JOIN versions USING (run_id, batch_id) WHERE product_id IS NOT NULL
)
SELECT run_id, batch_id, window_start, product_id,
       CASE WHEN was.view_count IS NULL THEN 'added'
            WHEN now.view_count IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       was.view_count AS old_count, now.view_count AS new_count
FROM content now
FULL JOIN (SELECT * REPLACE (turn + 1 AS turn) FROM content) was
    USING (turn, window_start, product_id)
JOIN versions USING (turn)
WHERE was.view_count IS DISTINCT FROM now.view_count"""

RESTART_COUNT_RECOVERY = """
WITH finals AS (
    SELECT DISTINCT *, run_id = max(run_id) OVER () AS survives FROM sink_batches
    QUALIFY batch_id = max(batch_id) OVER (PARTITION BY run_id)
)
SELECT window_start, product_id, sum(view_count)::BIGINT AS view_count, count(*) AS runs,
       sum(if(survives, view_count, 0))::BIGINT AS surviving_views,
       sum(if(survives, 0, view_count))::BIGINT AS lost_views
FROM finals WHERE product_id IS NOT NULL GROUP BY window_start, product_id"""

SNAPSHOT_BACKFILL = f"""
WITH {STORED_CTE}, {VIEWS_CTE}
SELECT window_start, window_end, product_id, view_count, 'stored' AS origin
FROM stored WHERE window_start NOT IN (SELECT window_start FROM hourly)
UNION ALL
SELECT window_start, window_end, product_id::VARCHAR, view_count, 'recounted' FROM hourly"""

SNAPSHOT_RECONCILE = f"""
WITH {STORED_CTE}, {VIEWS_CTE}
SELECT window_start, product_id, s.view_count AS stored_views, l.view_count AS log_views,
       coalesce(s.view_count, 0) - coalesce(l.view_count, 0) AS difference,
       CASE WHEN l.view_count IS NULL THEN 'only_stored' WHEN s.view_count IS NULL THEN 'only_log'
            WHEN s.view_count = l.view_count THEN 'equal' ELSE 'different' END AS status
FROM stored s
FULL JOIN (SELECT * REPLACE (product_id::VARCHAR AS product_id) FROM hourly) l
    USING (window_start, product_id)
WHERE window_start IN (SELECT window_start FROM stored INTERSECT SELECT window_start FROM hourly)"""

SNAPSHOT_VALUE_AUDIT = f"""
WITH {STORED_CTE}
SELECT window_start, product_id, view_count, starts IS NULL OR ends IS NULL AS bad_window,
       whole IS NULL AS not_a_number, whole IS NOT NULL AND number <> trunc(number) AS fractional,
       whole IS NOT NULL AND number < 0 AS negative, coalesce(whole, 0) AS loaded_count
FROM parsed WHERE bad_window OR not_a_number OR fractional OR negative"""

SNAPSHOT_RETENTION_ROLLUP = f"""
WITH {STORED_CTE},
aged AS (SELECT *, window_start < (max(window_start) OVER ())::DATE - 1 AS is_old FROM stored)
SELECT window_start, window_end, product_id, view_count, 'hour' AS grain FROM aged WHERE NOT is_old
UNION ALL
SELECT window_start::DATE::TIMESTAMP, (window_start::DATE + 1)::TIMESTAMP, product_id,
       sum(view_count)::BIGINT, 'day'
FROM aged WHERE is_old GROUP BY 1, 2, 3"""
