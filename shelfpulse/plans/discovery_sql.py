"""Brute-force DuckDB reference queries for the exact results in ``plans.discovery``."""

from shelfpulse.plans.inputs_sql import VIEWS_CTE

_PAIRS_CTE = f"""{VIEWS_CTE},
entries AS (
    SELECT user_session, product_id, count(*) OVER (PARTITION BY product_id) AS sessions
    FROM views WHERE user_session IS NOT NULL GROUP BY user_session, product_id
),
pairs AS (
    SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shared_sessions,
           min(a.sessions + b.sessions) - count(*) AS either
    FROM entries a JOIN entries b USING (user_session)
    WHERE a.product_id <> b.product_id GROUP BY 1, 2
)"""

CO_VIEWED_PRODUCTS = f"""
WITH {_PAIRS_CTE}
SELECT product_id, row_number() OVER (
           PARTITION BY product_id ORDER BY shared_sessions DESC, other_product_id
       ) AS rank, other_product_id, shared_sessions, shared_sessions / either AS overlap
FROM pairs WHERE shared_sessions >= 2 QUALIFY rank <= 8"""

CO_VIEW_GROUPS = f"""
WITH RECURSIVE {_PAIRS_CTE},
links AS (SELECT * FROM pairs WHERE shared_sessions >= 3 AND 10 * shared_sessions >= either),
reached(product_id, origin) AS (
    SELECT product_id, product_id FROM views
    UNION
    SELECT other_product_id, origin FROM reached JOIN links USING (product_id)
    WHERE origin < other_product_id
)
SELECT product_id, group_id, count(*) OVER family AS group_size,
       (sum(n) OVER family)::BIGINT AS group_views
FROM (SELECT product_id, min(origin) AS group_id FROM reached GROUP BY 1)
JOIN (SELECT product_id, count(*) AS n FROM views GROUP BY 1) USING (product_id)
WINDOW family AS (PARTITION BY group_id)"""

_PAGERANK_ITERATIONS = ",".join(f"""
scores_{iteration + 1} AS MATERIALIZED (
    SELECT product_id, steps_in, steps_out,
           (0.15 + 0.85 * sum(if(steps_out = 0, score, 0)) OVER ()) / count(*) OVER ()
           + 0.85 * coalesce(received, 0) AS score
    FROM scores_{iteration} LEFT JOIN (
        SELECT target AS product_id, sum(score / steps_out) AS received
        FROM steps JOIN scores_{iteration} ON source = product_id GROUP BY target
    ) USING (product_id)
)""" for iteration in range(10))

BROWSE_PAGERANK = f"""
WITH {VIEWS_CTE},
steps AS (
    SELECT lag(product_id) OVER (PARTITION BY user_session ORDER BY event_time, product_id) source,
           product_id AS target
    FROM views WHERE user_session IS NOT NULL QUALIFY source <> target
),
scores_0 AS MATERIALIZED (
    SELECT product_id, (SELECT count(*) FROM steps WHERE target = product_id) AS steps_in,
           (SELECT count(*) FROM steps WHERE source = product_id) AS steps_out,
           1 / count(*) OVER () AS score
    FROM (SELECT DISTINCT product_id FROM views)
),
{_PAGERANK_ITERATIONS}
SELECT * FROM scores_10"""
