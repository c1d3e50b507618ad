"""Queries over the ``orders`` and ``customer`` tables. Amounts are decimals, exact to the cent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import money
from tallyhouse.operators.ordering import (
    with_running_totals,
    find_first_exceeding_share,
)
from tallyhouse.operators.ranking import top
from tallyhouse.sources.tables import load_table


def customer_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and total spend for each customer with at least one order."""
    customers = load_table(spark, data_dir, "customer").selectExpr(
        "c_custkey AS customer_id", "c_name AS customer_name"
    )
    # Aggregate to one row per customer before the join to avoid skew from high-volume customers.
    totals = (
        _load_orders(spark, data_dir)
        .groupBy("customer_id")
        .agg(F.expr("count(*) AS order_count"), F.expr("sum(amount) AS total_amount"))
    )
    return customers.join(totals, "customer_id")


def top_customers(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Return the top ``k`` customers by total spend."""
    totals = customer_order_totals(spark, data_dir)
    top_k = top(totals, [F.desc_nulls_last("total_amount"), "customer_id"], k)
    return top_k.select("place", "customer_id", "customer_name", "total_amount")


def order_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative revenue and a three-order moving average over all orders, by order id."""
    running_totals = with_running_totals(
        _load_orders(spark, data_dir),
        ["order_id"],
        {"running_total": "amount"},
        moving={"moving_avg_3": F.avg("amount")},
        preceding=2,
    )
    return running_totals.withColumn(
        "moving_avg_3", F.col("moving_avg_3").cast("decimal(18,2)")
    )


def customer_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's cumulative spend, ordered by order id."""
    orders = _load_orders(spark, data_dir)
    return with_running_totals(
        orders, ["order_id"], {"running_total": "amount"}, by=["customer_id"]
    )


def revenue_half_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first order at which cumulative revenue exceeds half of total revenue."""
    half_point = find_first_exceeding_share(
        _load_orders(spark, data_dir).drop("customer_id"), ["order_id"], "amount"
    )
    return half_point.select("order_id", "running_total", "grand_total")


def _load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "orders").select(
        F.expr("o_orderkey AS order_id"),
        F.expr("o_custkey AS customer_id"),
        money(F.col("o_totalprice")).alias("amount"),
    )
