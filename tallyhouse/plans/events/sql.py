"""DuckDB SQL equivalents of the event queries."""

EVENT_SUMMARY = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, event_type NULLS LAST))::INT AS place,
       event_type, count(*) AS event_count, avg(amount) AS mean_amount
FROM shop_events
WHERE isfinite(amount) AND amount > 0
GROUP BY event_type
"""

EVENT_DAILY_AMOUNTS = """
SELECT ts::DATE AS event_date, event_type, count(*) AS event_count, avg(amount) AS mean_amount
FROM shop_events
WHERE isfinite(amount) AND amount > 0
GROUP BY 1, 2
"""

EVENT_SUMMARY_RECONCILE = """
WITH l AS (
    SELECT user_id, event_type, count(*) AS n, avg(amount) AS mean
    FROM shop_events WHERE isfinite(amount) AND amount > 0 GROUP BY 1, 2
), r AS (
    SELECT user_id, event_type, count(*) AS n, avg(amount) AS mean
    FROM (SELECT DISTINCT ON (event_id) * FROM shop_events)
    WHERE isfinite(amount) AND amount <> 0 AND ts IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(l.user_id, r.user_id) AS user_id,
       coalesce(l.event_type, r.event_type) AS event_type,
       CASE WHEN r.n IS NULL THEN 'left_only' WHEN l.n IS NULL THEN 'right_only'
            ELSE 'differs' END AS verdict,
       l.n AS left_count, l.mean AS left_mean, r.n AS right_count, r.mean AS right_mean
FROM l FULL JOIN r
  ON l.user_id IS NOT DISTINCT FROM r.user_id AND l.event_type IS NOT DISTINCT FROM r.event_type
WHERE l.n IS DISTINCT FROM r.n OR abs(l.mean - r.mean) > 0.000001
"""
