"""DuckDB SQL equivalents of the web log queries."""

LOG_COUNTS = """
SELECT 'total' AS dimension, '' AS label, count(*) AS requests FROM web_logs
UNION ALL SELECT 'status', coalesce(status, ''), count(*) FROM web_logs GROUP BY 2
UNION ALL SELECT 'path', coalesce(path, ''), count(*) FROM web_logs GROUP BY 2
UNION ALL SELECT 'ip', coalesce(ip, ''), count(*) FROM web_logs GROUP BY 2
UNION ALL SELECT 'hour', coalesce(substring(ts, 12, 2), ''), count(*) FROM web_logs GROUP BY 2
"""

LOG_REPORT = f"""
SELECT dimension AS section,
       (row_number() OVER (PARTITION BY dimension ORDER BY requests DESC, label))::INT AS place,
       label, requests, NULL::DOUBLE AS error_pct
FROM ({LOG_COUNTS})
QUALIFY dimension = 'status' OR place <= 5
UNION ALL
SELECT 'errors', 1, '', errors, 100 * errors / nullif(total, 0)
FROM (SELECT count(*) AS total, count(*) FILTER (status LIKE '5%') AS errors FROM web_logs)
"""

LOG_STATUS_TOTALS = """
SELECT status, count(*) AS requests
FROM (SELECT coalesce(status, '') AS status FROM web_logs)
GROUP BY ROLLUP (status)
"""

LOG_ERROR_RATE = r"""
SELECT date_trunc('hour', try_cast(ts AS TIMESTAMP)) AS hour_start,
       count(*) AS requests,
       count(*) FILTER (status LIKE '5%') AS errors,
       100 * errors / requests AS error_pct
FROM web_logs
WHERE regexp_full_match(ts, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
  AND ts NOT LIKE '0000%' AND try_cast(ts AS TIMESTAMP) IS NOT NULL
GROUP BY 1
"""
