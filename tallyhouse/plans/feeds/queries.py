"""Queries over the ``json_files`` table."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.feeds import intake
from tallyhouse.plans.feeds.definitions import MONTHLY_SALES, USERS, Feed
from tallyhouse.plans.feeds.trend import compute_monthly_trend
from tallyhouse.sources.tables import load_table
from tallyhouse.workspace import new_scratch_path


def users_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the user responses into one raw JSON string per record, without validation."""
    records = intake.list_records(_load_documents(spark, data_dir, USERS), USERS)
    return records.selectExpr("file_id", "record_index", "input AS record")


def users_json_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile schema drift by counting user records per top-level key and JSON value type."""
    return intake.count_json_types_by_key(
        _load_documents(spark, data_dir, USERS), USERS
    )


def users_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the user responses and return the valid users as typed rows."""
    documents = _load_documents(spark, data_dir, USERS)
    return intake.run_ingestion(
        documents, USERS, new_scratch_path(spark, "users")
    ).valid


def users_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected user record with its file id, index, raw input and all errors."""
    validated = intake.validate_documents(
        _load_documents(spark, data_dir, USERS), USERS
    )
    return intake.split_validation_results(validated, USERS).rejects


def users_validation_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per invalid field of each rejected user record, with the failure reason."""
    return users_rejects(spark, data_dir).selectExpr(
        "file_id", "record_index", "inline(errors)"
    )


def monthly_sales_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest monthly sales to CSV and a rejects file, and return each record's validation result."""
    documents = _load_documents(spark, data_dir, MONTHLY_SALES)
    result = intake.run_ingestion(
        documents, MONTHLY_SALES, new_scratch_path(spark, "sales"), "csv"
    )
    invalid = result.rejects.selectExpr(
        "file_id",
        "record_index",
        "false AS is_valid",
        "array_join(transform(errors, e -> concat(e.field, ':', e.code)), ';') AS errors",
    )
    valid = result.valid.selectExpr("*", "true AS is_valid", "'' AS errors")
    return invalid.unionByName(valid, allowMissingColumns=True)


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's monthly revenue, growth and running total from valid sales records."""
    validated = intake.validate_documents(
        _load_documents(spark, data_dir, MONTHLY_SALES), MONTHLY_SALES
    )
    return compute_monthly_trend(
        intake.split_validation_results(validated, MONTHLY_SALES).valid
    )


def _load_documents(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return intake.filter_feed_documents(load_table(spark, data_dir, "json_files"), feed)
