"""Exploratory analysis of churned vs. retained customers. Tests show association, not causation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import finite_or_null
from tallyhouse.operators.metrics import roc_auc
from tallyhouse.operators.pivots import pivot_sum
from tallyhouse.operators.profiling import compute_box_plot_statistics
from tallyhouse.operators.significance import (
    SIGNIFICANCE_LEVEL,
    chi_square_independence,
    welch_t_test,
)
from tallyhouse.sources.files import CsvLayout, read_csv
from tallyhouse.sources.inline import create_inline_table
from tallyhouse.sources.tables import SCHEMAS

NUMERIC_INPUTS = ("tenure_months", "monthly_charges", "total_charges", "num_services")
CATEGORICAL_INPUTS = ("gender", "senior", "contract", "payment_method")


def read_customers(
    spark: SparkSession, path: str, layout: CsvLayout = CsvLayout()
) -> DataFrame:
    """Read customer CSV files with the ``churn_customers`` schema."""
    return read_csv(spark, path, SCHEMAS["churn_customers"], layout)


def filter_labelled(customers: DataFrame) -> DataFrame:
    """Filter to customers with a known churn label: churned (1) or retained (0)."""
    return customers.where("churn IN (0, 1)")


def class_summary(customers: DataFrame) -> DataFrame:
    """Return each class's count, share, mean charges and mean tenure, rounded half to even."""
    class_stats = (
        filter_labelled(customers)
        .groupBy("churn")
        .agg(
            F.expr("count(*) AS customers"),
            F.avg(finite_or_null(F.col("monthly_charges"))).alias("charges"),
            F.expr("avg(tenure_months) AS tenure"),
        )
    )
    return class_stats.selectExpr(
        "churn",
        "customers",
        "bround(customers / sum(customers) OVER (), 3) AS share",
        "bround(charges, 2) AS mean_monthly_charges",
        "bround(tenure, 1) AS mean_tenure",
    )


def charge_boxes(customers: DataFrame) -> DataFrame:
    """Compute box plot statistics of monthly charges for each class."""
    box_stats = compute_box_plot_statistics(
        filter_labelled(customers), ["churn"], "monthly_charges"
    )
    return box_stats.withColumnRenamed("size", "customers")


def contract_crosstab(customers: DataFrame) -> DataFrame:
    """Count ``retained`` and ``churned`` customers for each contract type."""
    with_contract = filter_labelled(customers).where("contract IS NOT NULL")
    return pivot_sum(
        with_contract, ["contract"], "churn", {0: "retained", 1: "churned"}, F.lit(1)
    )


def charges_test(customers: DataFrame) -> DataFrame:
    """Run Welch's t-test on the mean monthly charges of churned vs. retained customers."""
    charges = finite_or_null(F.col("monthly_charges"))
    result = welch_t_test(filter_labelled(customers), charges, F.expr("churn = 1"))
    return result.withColumnsRenamed(
        {
            "first_size": "churned",
            "second_size": "retained",
            "first_mean": "churned_mean",
            "second_mean": "retained_mean",
        }
    )


def contract_test(customers: DataFrame) -> DataFrame:
    """Run a chi-square test of independence between churn and contract type."""
    result = chi_square_independence(filter_labelled(customers), "contract", "churn")
    return result.withColumnRenamed("total", "customers")


def summarize_significance_tests(
    t_test_result: DataFrame, chi2_result: DataFrame
) -> DataFrame:
    """Combine the t-test and chi-square results into one table formatted for reporting."""
    results = t_test_result.selectExpr(
        "'monthly_charges' AS factor", "'t' AS test", "t_stat AS statistic", "p_value"
    ).union(chi2_result.selectExpr("'contract'", "'chi-square'", "chi2", "p_value"))
    return results.selectExpr(
        "*",
        "if(p_value IS NULL, NULL, format_string('%.2e', p_value)) AS p_text",
        f"p_value < {SIGNIFICANCE_LEVEL} AS significant",
    )


def compute_univariate_aucs(customers: DataFrame) -> DataFrame:
    """Compute the ROC AUC of each numeric feature as a standalone churn predictor."""
    unpivoted = filter_labelled(customers).unpivot(
        "churn", list(NUMERIC_INPUTS), "score_column", "score"
    )
    scores = unpivoted.withColumn("score", finite_or_null(F.col("score")))
    feature_names = create_inline_table(
        customers.sparkSession, "score_column string", zip(NUMERIC_INPUTS)
    )
    padded = scores.unionByName(feature_names, allowMissingColumns=True)
    return roc_auc(padded, "score", "churn", ["score_column"])


def predict_baseline(customers: DataFrame) -> DataFrame:
    """Add ``predicted`` from a rule-based baseline: short tenure or high charges predict churn."""
    at_risk = (F.col("tenure_months") < 6) | (
        finite_or_null(F.col("monthly_charges")) > 90
    )
    return customers.withColumn("predicted", F.when(at_risk, 1).otherwise(0))
