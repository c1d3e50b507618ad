"""Queries that run a streaming job over all available input and return its output."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.feeds.definitions import USERS
from tallyhouse.plans.feeds.intake import count_records_per_file
from tallyhouse.streaming import aggregations
from tallyhouse.streaming.intake import StreamingIngestion
from tallyhouse.workspace import new_scratch_path


def log_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by status, path, IP address and hour over a stream of log files."""
    return _process_available_data(spark, data_dir, aggregations.LOG_COUNTS)


def log_error_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly server error rate, including late-arriving records."""
    return _process_available_data(spark, data_dir, aggregations.LOG_ERROR_RATE)


def event_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean of positive amounts per event type, after deduplication."""
    return _process_available_data(spark, data_dir, aggregations.EVENT_SUMMARY)


def viewing_binge_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect binges in a stream of viewing records that may arrive out of order."""
    return _process_available_data(spark, data_dir, aggregations.VIEWING_BINGE)


def users_validate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a stream of user responses and count the stored records per file."""
    job = StreamingIngestion(USERS)
    output_dir = new_scratch_path(spark, "stream")
    job.start(spark, data_dir, output_dir).awaitTermination()
    return count_records_per_file(job.read(spark, output_dir))


def _process_available_data(
    spark: SparkSession, data_dir: str, job: aggregations.StreamingAggregation
) -> DataFrame:
    output_dir = new_scratch_path(spark, "stream")
    job.start(spark, data_dir, output_dir).awaitTermination()
    return job.read(spark, output_dir)
