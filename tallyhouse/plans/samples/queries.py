"""Sample tables sized to match, or derived from, the tables in a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.draws import DeterministicRandom
from tallyhouse.operators.defects import inject
from tallyhouse.plans.samples import series, synthetic
from tallyhouse.sources.catalog import scratch_namespace
from tallyhouse.sources.files import store
from tallyhouse.sources.tables import load_table
from tallyhouse.workspace import new_scratch_path

logger = logging.getLogger(__name__)


def series_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a formula-based order table with the same row count as ``orders``."""
    orders_df = series.orders(spark, _size(spark, data_dir, "orders"))
    return _save_as_table(orders_df, "orders", series.ORDER_COLUMNS)


def series_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return formula-based enrollments for ``students``. Some students have none."""
    enrollments_df = series.enrollments(load_table(spark, data_dir, "students"))
    return _save_as_table(enrollments_df, "enrollments", series.ENROLLMENT_COLUMNS)


def synthetic_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a time-ordered synthetic log with the same row count as ``web_logs``."""
    logs_df = synthetic.web_logs(spark, _size(spark, data_dir, "web_logs"))
    return _save_as_csv(logs_df.select("line_no", "ts", "status", "bytes"))


def synthetic_churn_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return synthetic customers with a known churn signal.

    The row count matches ``churn_customers``.
    """
    customers_df = synthetic.churn_customers(
        spark, _size(spark, data_dir, "churn_customers")
    )
    return _save_as_csv(
        customers_df.select(
            "customer_no", "tenure_months", "monthly_charges", "contract", "churn"
        )
    )


def inject_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject data quality defects into ``part`` at fixed rates, with a flag column per defect."""
    parts_df = load_table(spark, data_dir, "part").select(
        "p_partkey", "p_brand", "p_size", "p_retailprice"
    )
    defects = synthetic.build_export_defects("p_brand", "p_size", "p_retailprice")
    dirty_df = inject(parts_df, DeterministicRandom("p_partkey"), defects)
    return dirty_df.withColumnsRenamed(
        {"blank_label": "blank_brand", "huge_count": "huge_size"}
    )


def _size(spark: SparkSession, data_dir: str, table_name: str) -> int:
    return load_table(spark, data_dir, table_name).count()


def _save_as_table(df: DataFrame, table_name: str, schema: str) -> DataFrame:
    with scratch_namespace(df.sparkSession, "samples") as namespace:
        saved_df = namespace.replace_table(table_name, schema, df)
    logger.info("The sample table %s has %d rows", table_name, saved_df.count())
    return saved_df


def _save_as_csv(df: DataFrame) -> DataFrame:
    return store(df, new_scratch_path(df.sparkSession, "sample"), "csv")
