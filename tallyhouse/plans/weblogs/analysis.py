"""Access log metrics. Each row is one request, and null fields are treated as empty strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_clock_hour
from tallyhouse.operators.counting import (
    count_by_dimensions,
    estimate_distinct_counts,
    find_heavy_hitters,
)
from tallyhouse.operators.ranking import rank_summary, top_per_group
from tallyhouse.operators.rows import with_columns_no_pushdown
from tallyhouse.sources.files import CsvLayout, read_csv
from tallyhouse.sources.tables import SCHEMAS

# The hour is a substring of the raw timestamp, so it aggregates across dates and needs no parsing.
_DIMENSIONS = {
    "status": "status",
    "path": "path",
    "ip": "ip",
    "hour": "substring(ts, 12, 2)",
}


def read_access_logs(
    spark: SparkSession, path: str, layout: CsvLayout = CsvLayout()
) -> DataFrame:
    """Read CSV access logs with every column as a string."""
    return read_csv(spark, path, SCHEMAS["web_logs"], layout)


def request_counts(logs: DataFrame) -> DataFrame:
    """Count ``requests`` in total and by status, path, IP and hour (batch or streaming)."""
    dimensions = {
        name: F.expr(f"coalesce({expr}, '')") for name, expr in _DIMENSIONS.items()
    }
    return count_by_dimensions(logs, dimensions, "requests")


def traffic_report(logs: DataFrame, top: int = 5) -> DataFrame:
    """Report total requests, server errors, all status counts and the top paths, hours and IPs.

    The logs are scanned once. The query fails if the status counts do not sum to the total.
    """
    sort_order = [F.desc("requests"), "label"]
    # Put each status in its own group so that the top-N limit never drops one.
    group_keys = ["dimension", F.expr("if(dimension = 'status', label, NULL)")]
    top_counts = top_per_group(
        request_counts(logs), group_keys, sort_order, top
    ).selectExpr(
        "*",
        "sum(if(dimension = 'status', requests, 0)) OVER () AS with_status",
        "sum(if(dimension = 'status' AND label LIKE '5%', requests, 0)) OVER () AS errors",
    )
    section_expr = """explode(CASE
        WHEN dimension != 'total' THEN array(dimension)
        WHEN with_status = requests THEN array('total', 'errors')
        ELSE raise_error('The status counts do not add up to the total')
    END) AS section"""
    report = top_counts.selectExpr("*", section_expr).selectExpr(
        "section",
        "label",
        "if(section = 'errors', try_divide(100 * errors, requests), NULL) AS error_pct",
        "if(section = 'errors', errors, requests) AS requests",
    )
    ranked = rank_summary(report, sort_order, by=["section"])
    return ranked.select("section", "place", "label", "requests", "error_pct")


def count_requests_by_status(logs: DataFrame) -> DataFrame:
    """Count ``requests`` per status, plus a grand total row with a null status."""
    counts = count_by_dimensions(
        logs, {"status": F.expr("coalesce(status, '')")}, "requests"
    )
    return counts.selectExpr(
        "if(dimension = 'status', label, NULL) AS status", "requests"
    )


def hourly_error_rate(logs: DataFrame) -> DataFrame:
    """Return hourly request counts, server error counts and error percentages (batch or streaming).

    Rows without a valid timestamp are skipped.
    """
    return (
        with_columns_no_pushdown(logs, {"hour_start": parse_clock_hour(F.col("ts"))})
        .where("hour_start IS NOT NULL")
        .groupBy("hour_start")
        .agg(
            F.expr("count(*) AS requests"),
            F.expr("count_if(status LIKE '5%') AS errors"),
        )
        .selectExpr("*", "100 * errors / requests AS error_pct")
    )


def find_heavy_hitter_ips(
    logs: DataFrame, min_share: float = 0.005, error_share: float = 0.001
) -> DataFrame:
    """Find IPs that send at least ``min_share`` of all requests, without a counter per IP."""
    heavy_hitters = find_heavy_hitters(
        logs, F.expr("coalesce(ip, '')"), min_share, error_share
    )
    return heavy_hitters.toDF("ip", "requests_estimate")


def estimate_distinct_ips(logs: DataFrame) -> DataFrame:
    """Estimate distinct non-empty IPs per day and in total, along with exact request counts."""
    daily_ips = logs.selectExpr("coalesce(left(ts, 10), '') AS log_day", "ip")
    return estimate_distinct_counts(
        daily_ips, "log_day", F.expr("nullif(ip, '')")
    ).selectExpr(
        "if(is_total, 'total', 'day') AS row_kind",
        "coalesce(log_day, '') AS log_day",
        "row_count AS requests",
        "estimate AS ips_estimate",
    )
