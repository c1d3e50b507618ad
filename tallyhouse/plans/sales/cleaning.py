"""Clean a raw order export into typed orders with a net amount, preserving every row."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import check
from tallyhouse.functions.dates import parse_iso_date
from tallyhouse.functions.numbers import parse_number
from tallyhouse.operators.cleaning import CleaningLimits, CleaningConfig
from tallyhouse.sources.files import CsvLayout, read_csv, store
from tallyhouse.sources.inline import create_inline_table
from tallyhouse.sources.tables import SCHEMAS

logger = logging.getLogger(__name__)

NUMERIC_COLUMNS = ("quantity", "unit_price", "discount")
UNKNOWN_REGION = "Unknown"
RECIPE = CleaningConfig(
    fill="unit_price", fill_by="category", winsorize=("quantity", "unit_price")
)


@dataclass(frozen=True)
class CleaningResult:
    """The persisted output of a cleaning run, with its row and missing-price counts."""

    rows: DataFrame
    row_count: int
    missing_prices: int


def read_orders(
    spark: SparkSession, path: str, layout: CsvLayout = CsvLayout()
) -> DataFrame:
    """Read CSV order exports with every column as a string."""
    return read_csv(spark, path, SCHEMAS["sales_raw"], layout)


def cast_columns(raw_df: DataFrame) -> DataFrame:
    """Cast raw string columns to their target types. Empty or unparseable values become null."""
    return raw_df.withColumns(
        {
            "order_date": parse_iso_date(F.col("order_date")),
            "region": F.expr("nullif(region, '')"),
            "category": F.expr("nullif(category, '')"),
            **{name: parse_number(F.col(name)) for name in NUMERIC_COLUMNS},
        }
    )


def impute_and_clip(orders_df: DataFrame, limits: CleaningLimits) -> DataFrame:
    """Impute nulls, clip outliers, and derive ``amount``, rounded half-even to a whole number."""
    cleaned_df = limits.apply(orders_df, floors={"unit_price": 0.0}).fillna(
        {"region": UNKNOWN_REGION}
    )
    # Adding zero normalizes -0.0 to 0.0.
    return cleaned_df.selectExpr(
        "*", "rint(quantity * unit_price * (1 - discount)) + 0d AS amount"
    )


def clean_orders(raw_df: DataFrame) -> DataFrame:
    """Cast the columns, impute missing prices with the category median, and clip outliers."""
    orders_df = cast_columns(raw_df)
    return impute_and_clip(orders_df, RECIPE.learn(orders_df))


def run_cleaning(
    raw_df: DataFrame, output_path: str, *, exact: bool = True
) -> CleaningResult:
    """Write the cleaned orders to a new Parquet table and run data quality checks on it.

    If ``exact`` is false, the medians and quartiles are approximated with sketches.
    """
    orders_df = cast_columns(raw_df)
    limits = RECIPE.learn(orders_df) if exact else RECIPE.estimate(orders_df)
    saved_df = store(impute_and_clip(orders_df, limits), output_path)
    row_count, missing_regions, missing_prices, negative_prices = saved_df.selectExpr(
        "count(*)",
        "count_if(region IS NULL)",
        "count_if(unit_price IS NULL)",
        "count_if(unit_price < 0)",
    ).first()
    check(row_count == limits.rows_seen(), "Cleaning changed the number of orders")
    check(missing_regions == 0, "Cleaning left orders without a region")
    check(negative_prices == 0, "Cleaning left negative prices")
    logger.info(
        "Cleaned %d orders; %d prices are still missing", row_count, missing_prices
    )
    return CleaningResult(saved_df, row_count, missing_prices)


def audit_cleaning(raw_df: DataFrame) -> DataFrame:
    """Return null counts and min/max values, one row per ``stage`` ('before' and 'after')."""
    orders_df = cast_columns(raw_df)
    original_values = F.struct("region", "unit_price", "quantity")
    # Keep the original values on each row so both stages can be aggregated in a single pass.
    cleaned_df = impute_and_clip(
        orders_df.withColumn("before", original_values), RECIPE.learn(orders_df)
    )
    stacked_df = cleaned_df.selectExpr(
        """stack(2, 'before', before.region, before.unit_price, before.quantity,
                    'after', region, unit_price, quantity) AS (stage, region, price, quantity)""",
        "true AS counted",
    )
    placeholder_df = create_inline_table(
        raw_df.sparkSession, "stage string", [("before",), ("after",)]
    )
    return (
        stacked_df.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("stage")
        .agg(
            F.expr("count(counted) AS row_count"),
            F.expr("count(counted) - count(region) AS missing_regions"),
            F.expr("count(counted) - count(price) AS missing_prices"),
            F.expr("min(price) AS min_price"),
            F.expr("max(price) AS max_price"),
            F.expr("max(quantity) AS max_quantity"),
        )
    )


def limits_to_dataframe(limits: CleaningLimits) -> DataFrame:
    """Return the medians and IQR fences as rows of ``statistic``, ``subject`` and ``estimate``."""
    medians_df = limits.medians.selectExpr(
        "'median' AS statistic", "category AS subject", "median AS estimate"
    )
    return medians_df.unionByName(
        limits.fences.unpivot("subject", None, "statistic", "estimate")
    )
