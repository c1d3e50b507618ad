"""DuckDB reference queries for the streaming jobs, whose final output must match the batch jobs."""

from tallyhouse.plans.viewing.sql import VIEWING_BINGES
from tallyhouse.plans.weblogs.sql import LOG_COUNTS, LOG_ERROR_RATE

LOG_COUNTS_STREAM = f"SELECT * FROM ({LOG_COUNTS}) WHERE requests > 0"

LOG_ERROR_RATE_STREAM = LOG_ERROR_RATE

VIEWING_BINGE_STREAM = VIEWING_BINGES

EVENT_SUMMARY_STREAM = """
SELECT event_type, count(*) AS event_count, avg(amount) AS mean_amount
FROM (SELECT DISTINCT * FROM shop_events)
WHERE isfinite(amount) AND amount > 0
GROUP BY event_type
"""
