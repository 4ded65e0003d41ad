"""DuckDB SQL queries that reproduce the results of ``plans.traffic``."""

from shelfpulse.plans.inputs_sql import (
    EVENTS_CTE,
    MESSAGES_CTE,
    REPORT_CTE,
    VIEWS_CTE,
    parse_timestamp_sql,
)

HOURLY_VIEW_COUNTS = f"WITH {VIEWS_CTE} SELECT * FROM hourly"

BUSIEST_PRODUCT_HOURS = f"""
WITH {VIEWS_CTE}
SELECT *, row_number() OVER (ORDER BY view_count DESC, window_start, product_id) AS rank
FROM hourly QUALIFY rank <= 100"""

LOST_VIEW_AUDIT = f"""
SELECT reason, translate(value, '012345678', '999999999') AS form, count(*) AS lost_views,
       min(value) AS example
FROM (
    SELECT 'misspelt_type' AS reason, event_type AS value FROM shop_events
    WHERE event_type <> 'view' AND lower(trim(event_type, ' ')) = 'view'
    UNION ALL
    SELECT 'no_product', NULL FROM shop_events WHERE event_type = 'view' AND product_id IS NULL
    UNION ALL
    SELECT 'bad_time', event_time FROM shop_events
    WHERE event_type = 'view' AND product_id IS NOT NULL
      AND {parse_timestamp_sql("event_time", " UTC")} IS NULL
) GROUP BY ALL"""

REPEATED_EVENT_AUDIT = f"""
WITH {VIEWS_CTE}
SELECT window_start, product_id, sum(copies)::BIGINT AS view_count, count(*) AS distinct_views,
       sum(copies - 1)::BIGINT AS extra_views, max(copies) AS max_copies
FROM (SELECT *, count(*) AS copies FROM views GROUP BY ALL)
GROUP BY window_start, product_id HAVING max(copies) > 1"""

_MAX_EVENT_TIME_CTE = f"""{MESSAGES_CTE},
fronts AS (
    SELECT *, max(event_time) OVER (
        ORDER BY received_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    ) AS front
    FROM streamed
)"""

LATENESS_LIMIT_LOSSES = f"""
WITH {_MAX_EVENT_TIME_CTE}
SELECT *, lost_views / nullif(views, 0) AS lost_share FROM (
    SELECT limit_seconds, (SELECT count(*) FROM fronts) AS views,
           (SELECT count(*) FROM fronts WHERE front >= window_end + to_seconds(limit_seconds))
           AS lost_views
    FROM (SELECT unnest([0, 60, 600, 3600, 21600, 86400, 259200])::BIGINT AS limit_seconds)
)"""

LATE_VIEW_AUDIT = f"""
WITH {_MAX_EVENT_TIME_CTE}
SELECT window_start, count(*) AS views,
       count(*) FILTER (front > event_time + INTERVAL 10 MINUTE) AS late_views,
       count(*) FILTER (front >= window_end + INTERVAL 10 MINUTE) AS after_close,
       greatest(max(date_diff('second', event_time, front)), 0) AS max_lag_seconds
FROM fronts GROUP BY window_start"""

HEAVY_VIEWER_AUDIT = f"""
WITH {VIEWS_CTE},
own AS (
    SELECT window_start, user_id, product_id, count(*) AS n
    FROM views WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT window_start, user_id, sum(n)::BIGINT AS views, count(*) AS products,
       first(product_id ORDER BY n DESC, product_id) AS top_product_id, max(n) AS top_product_views,
       first(n / view_count ORDER BY n DESC, product_id) AS share_of_product
FROM own JOIN hourly USING (window_start, product_id)
GROUP BY window_start, user_id HAVING sum(n) >= 20"""

LOCAL_TIME_WINDOWS = f"""
WITH {VIEWS_CTE},
hours AS (
    SELECT window_start, timezone('America/New_York', timezone('UTC', window_start)) AS clock,
           count(*) AS n, count(DISTINCT product_id) AS num_products
    FROM views GROUP BY window_start
)
SELECT window_start, strftime(clock, '%Y-%m-%d %H:%M:%S') AS local_start,
       date_diff('minute', window_start, clock) AS utc_offset_minutes, n AS views, num_products,
       (sum(n) OVER (PARTITION BY clock::DATE))::BIGINT AS local_day_views
FROM hours"""

RISING_FALLING_PRODUCTS = f"""
WITH {REPORT_CTE},
earlier AS (SELECT * REPLACE (window_start + INTERVAL 1 HOUR AS window_start) FROM report),
compared AS (
    SELECT window_start, product_id, product_name, coalesce(report.view_count, 0) AS view_count,
           coalesce(earlier.view_count, 0) AS previous_count
    FROM report FULL JOIN earlier USING (window_start, product_id, product_name)
)
SELECT *, view_count - previous_count AS view_change,
       ['falling', 'flat', 'rising'][sign(view_change) + 2] AS direction,
       CASE WHEN previous_count > 0 THEN view_change / previous_count END AS growth
FROM compared
WHERE window_start IN (SELECT window_start FROM report INTERSECT SELECT window_start FROM earlier)
"""

DAILY_RANK_MOVES = f"""
WITH {VIEWS_CTE},
daily AS (
    SELECT view_date,
           row_number() OVER (PARTITION BY view_date ORDER BY count(*) DESC, product_id) AS rank,
           product_id, count(*) AS views
    FROM views GROUP BY view_date, product_id
)
SELECT d.*, p.rank AS previous_rank, p.rank - d.rank AS places_gained,
       coalesce(p.rank > 8, true) AS new_entry
FROM daily d LEFT JOIN daily p ON p.product_id = d.product_id AND p.view_date = d.view_date - 1
WHERE d.rank <= 8"""

HOT_SPOTS = f"""
WITH {VIEWS_CTE},
judged AS (
    SELECT window_start, product_id, view_count, (
        SELECT coalesce(sum(p.view_count), 0)::BIGINT FROM hourly p
        WHERE p.product_id = h.product_id AND p.window_start < h.window_start
          AND p.window_start >= h.window_start - INTERVAL 24 HOUR
    ) AS prior_views
    FROM hourly h
    WHERE view_count >= 5
      AND window_start >= (SELECT min(window_start) + INTERVAL 24 HOUR FROM hourly)
)
SELECT *, 24 * view_count / nullif(prior_views, 0) AS lift
FROM judged WHERE 6 * view_count >= prior_views"""

TRAILING_DAY_LEADERBOARD = f"""
WITH {VIEWS_CTE},
spread AS (SELECT *, window_end + to_hours(unnest(range(24))) AS as_of FROM hourly)
SELECT as_of, row_number() OVER (PARTITION BY as_of ORDER BY sum(view_count) DESC, product_id) rank,
       product_id, sum(view_count)::BIGINT AS views
FROM spread WHERE as_of <= (SELECT max(window_end) FROM hourly)
GROUP BY as_of, product_id QUALIFY rank <= 8"""

PRODUCT_MOMENTUM = f"""
WITH {VIEWS_CTE},
aged AS (
    SELECT product_id, view_date - min(view_date) OVER () AS day,
           date_diff('second', event_time, max(event_time) OVER ()) AS age
    FROM views
),
daily AS (
    SELECT product_id, day, count(age) AS n, sum(pow(0.5, age / 86400)) AS decayed
    FROM (
        SELECT product_id, unnest(range((SELECT max(day) + 1 FROM aged))) AS day
        FROM (SELECT DISTINCT product_id FROM aged)
    ) LEFT JOIN aged USING (product_id, day)
    GROUP BY ALL
)
SELECT product_id, sum(n)::BIGINT AS views, sum(decayed) AS decayed_views,
       CASE WHEN count(*) > 1 THEN regr_slope(n, day) END AS daily_slope
FROM daily GROUP BY product_id"""

LEADERBOARD_STREAKS = f"""
WITH {VIEWS_CTE},
leaders AS (
    SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY view_count DESC, product_id) r
    FROM hourly QUALIFY r <= 8
),
marked AS (
    SELECT *, window_start IS DISTINCT FROM
              lag(window_end) OVER (PARTITION BY product_id ORDER BY window_start) AS begins
    FROM leaders
)
SELECT product_id, streak_start, max(window_end) AS streak_end, count(*) AS hours,
       sum(view_count)::BIGINT AS views, min(r) AS best_rank
FROM (
    SELECT *, max(if(begins, window_start, NULL))
              OVER (PARTITION BY product_id ORDER BY window_start) AS streak_start
    FROM marked
) GROUP BY product_id, streak_start"""

CATALOG_COVERAGE = f"""
WITH {VIEWS_CTE}
SELECT product_id,
       CASE WHEN n IS NULL THEN 'unviewed' WHEN c.product_id IS NULL THEN 'unlisted'
            WHEN product_name IS NULL THEN 'unnamed' ELSE 'named' END AS status,
       coalesce(n, 0) AS views, last_viewed
FROM product_catalog c FULL JOIN (
    SELECT product_id::VARCHAR AS product_id, count(*) AS n, max(event_time) AS last_viewed
    FROM views GROUP BY 1
) USING (product_id)"""

CATEGORY_LEADERS = f"""
WITH {VIEWS_CTE},
counts AS (SELECT view_date, category_id, product_id, count(*) AS n FROM views GROUP BY ALL)
SELECT view_date, category_id,
       row_number() OVER (shelf ORDER BY n DESC, counts.product_id) AS rank, counts.product_id,
       coalesce(product_name, counts.product_id::VARCHAR) AS product_name, n AS views,
       n / sum(n) OVER shelf AS share
FROM counts LEFT JOIN product_catalog c ON c.product_id = counts.product_id::VARCHAR
WINDOW shelf AS (PARTITION BY view_date, category_id) QUALIFY rank <= 3"""

CATEGORY_TREE_VIEWS = f"""
WITH {VIEWS_CTE},
levels AS (
    SELECT product_id, user_id, unnest([pieces[1:n] FOR n IN range(len(pieces) + 1)]) AS path
    FROM (SELECT *, string_split(coalesce(category_code, ''), '.') AS pieces FROM views)
)
SELECT coalesce(array_to_string(path, '.'), '') AS category_path, len(path) AS depth,
       count(*) AS views, count(DISTINCT product_id) AS products, count(DISTINCT user_id) AS viewers
FROM levels WHERE NOT list_contains(path, '') GROUP BY path"""

BRAND_DAILY_SHARE = f"""
WITH {VIEWS_CTE}
SELECT view_date, nullif(lower(trim(brand, ' ')), '') AS brand, count(*) AS views,
       count(DISTINCT product_id) AS products,
       count(*) / sum(count(*)) OVER (PARTITION BY view_date) AS share
FROM views GROUP BY 1, 2"""

UNIQUE_VIEWER_LEADERBOARD = f"""
WITH {VIEWS_CTE}
SELECT window_start,
       row_number() OVER (hour ORDER BY count(DISTINCT user_id) DESC, product_id) AS rank,
       product_id, count(DISTINCT user_id) AS viewers, count(*) AS view_count,
       row_number() OVER (hour ORDER BY count(*) DESC, product_id) AS rank_by_views
FROM views GROUP BY window_start, product_id
WINDOW hour AS (PARTITION BY window_start) QUALIFY rank <= 8"""

HOURLY_EVENT_MIX = f"""
WITH {EVENTS_CTE}
SELECT date_trunc('hour', event_time) AS window_start, product_id,
       count(*) FILTER (event_type = 'view') AS views,
       count(*) FILTER (event_type = 'cart') AS carts,
       count(*) FILTER (event_type = 'remove_from_cart') AS removals,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       sum(if(event_type = 'purchase' AND isfinite(price) AND price > 0, price, 0)) AS revenue
FROM logged WHERE event_type IN ('view', 'cart', 'remove_from_cart', 'purchase') GROUP BY 1, 2"""

PRODUCT_FUNNEL = f"""
WITH {EVENTS_CTE},
viewed AS (
    SELECT product_id, user_session, min(event_time) AS since FROM logged
    WHERE event_type = 'view' AND user_session IS NOT NULL GROUP BY ALL
),
carted AS (
    SELECT product_id, user_session, min(event_time) AS since FROM logged NATURAL JOIN viewed
    WHERE event_type = 'cart' AND event_time >= viewed.since GROUP BY ALL
),
bought AS (
    SELECT product_id, user_session, min(event_time) AS since FROM logged NATURAL JOIN carted
    WHERE event_type = 'purchase' AND event_time >= carted.since GROUP BY ALL
)
SELECT product_id, count(*) AS viewed_sessions, count(carted.since) AS carted_sessions,
       count(bought.since) AS purchased_sessions, count(bought.since) / count(*) AS conversion
FROM viewed LEFT JOIN carted USING (product_id, user_session)
            LEFT JOIN bought USING (product_id, user_session)
GROUP BY product_id"""

PURCHASE_ATTRIBUTION = f"""
WITH {EVENTS_CTE},
credited AS (
    SELECT *, (
        SELECT max(v.event_time) FROM logged v
        WHERE v.event_type = 'view' AND v.user_id = p.user_id AND v.product_id = p.product_id
          AND v.event_time <= p.event_time
    ) AS viewed
    FROM logged p WHERE event_type = 'purchase'
)
SELECT date_trunc('hour', viewed) AS window_start, product_id, count(*) AS purchases,
       sum(if(isfinite(price) AND price > 0, price, 0)) AS revenue,
       avg(epoch(event_time) - epoch(viewed)) AS mean_wait_seconds
FROM credited GROUP BY 1, 2"""

PRODUCT_PRICE_HISTORY = f"""
WITH {EVENTS_CTE},
holding AS (
    SELECT product_id, event_time, price, category_id FROM logged
    WHERE category_id IS NOT NULL AND isfinite(price) AND price >= 0
    QUALIFY row_number() OVER (
        PARTITION BY product_id, event_time ORDER BY price DESC, category_id DESC
    ) = 1
),
changes AS (
    SELECT * FROM holding WINDOW w AS (PARTITION BY product_id ORDER BY event_time)
    QUALIFY lag(price) OVER w IS DISTINCT FROM price OR lag(category_id) OVER w != category_id
),
versions AS (
    SELECT product_id, row_number() OVER w AS version_no, event_time AS valid_from,
           lead(event_time) OVER w AS valid_to, price, category_id
    FROM changes WINDOW w AS (PARTITION BY product_id ORDER BY event_time)
)
SELECT *, (
    SELECT count(*) FROM logged v
    WHERE v.event_type = 'view' AND v.product_id = versions.product_id
      AND v.event_time >= valid_from AND (valid_to IS NULL OR v.event_time < valid_to)
) AS views
FROM versions"""

VIEWER_RETENTION = f"""
WITH {VIEWS_CTE},
cohorts AS (
    SELECT user_id, min(view_date) AS cohort_date,
           count(*) OVER (PARTITION BY min(view_date)) AS cohort_users
    FROM views WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT cohort_date, view_date, view_date - cohort_date AS days_later, cohort_users,
       count(DISTINCT user_id) AS active_users, count(*) AS views,
       count(DISTINCT user_id) / cohort_users AS retention
FROM views JOIN cohorts USING (user_id) GROUP BY cohort_date, view_date, cohort_users"""
