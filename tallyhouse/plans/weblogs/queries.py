"""Queries over the ``web_logs`` table."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.weblogs import analysis
from tallyhouse.sources.tables import load_table


def log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total traffic, the error rate, status counts and the top five paths, hours and IPs."""
    return analysis.traffic_report(load_table(spark, data_dir, "web_logs"))


def log_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full request counts by dimension, from which traffic rankings can be derived."""
    return analysis.request_counts(load_table(spark, data_dir, "web_logs"))


def log_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per status and in total, scanning only the ``status`` column."""
    return analysis.count_requests_by_status(load_table(spark, data_dir, "web_logs"))


def log_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly server error rate, to help locate outages."""
    return analysis.hourly_error_rate(load_table(spark, data_dir, "web_logs"))


def log_heavy_ips_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the IPs with at least 0.5% of all requests, using bounded memory."""
    return analysis.find_heavy_hitter_ips(load_table(spark, data_dir, "web_logs"))


def log_distinct_ips_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct IPs per day and in total."""
    return analysis.estimate_distinct_ips(load_table(spark, data_dir, "web_logs"))
