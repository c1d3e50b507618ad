"""Month-over-month revenue trends by region."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_MONTH_PATTERN = r"\A[0-9]{4}-(0[1-9]|1[0-2])\z"


def compute_monthly_trend(sales: DataFrame) -> DataFrame:
    """Aggregate ``records`` and ``revenue`` by ``region`` and ``sales_month``, with trend metrics.

    ``growth_factor`` is revenue divided by the previous calendar month's revenue, or null if that
    month has no sales. ``running_revenue`` is the region's cumulative revenue. Months not in
    ``yyyy-MM`` format are grouped under null and excluded from both metrics.

    The window runs after aggregation, so each region has one row per month at any sales volume.
    """
    month = F.when(F.col("sales_month").rlike(_MONTH_PATTERN), F.col("sales_month"))
    monthly_totals = sales.groupBy("region", month.alias("sales_month")).agg(
        F.expr("count(*) AS records"), F.expr("sum(amount) AS revenue")
    )
    month_index = F.expr("12 * int(left(sales_month, 4)) + int(right(sales_month, 2))")
    window = Window.partitionBy("region").orderBy(month_index.asc_nulls_last())
    is_consecutive = F.lag(month_index).over(window) == month_index - 1
    growth = F.try_divide("revenue", F.lag("revenue").over(window))
    return monthly_totals.withColumns(
        {
            "growth_factor": F.when(is_consecutive, growth),
            "running_revenue": F.when(
                month_index.isNotNull(), F.sum("revenue").over(window)
            ),
        }
    )
