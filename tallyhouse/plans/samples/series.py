"""Formula-based sample tables. Values are derived from row numbers, so they are predictable."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.rows import explode_by_count
from tallyhouse.sources.inline import create_range_df

NUM_CUSTOMERS = 500

ORDER_COLUMNS = "order_id bigint, customer_id bigint, amount decimal(10,2)"
ENROLLMENT_COLUMNS = "student_id bigint, slot int, course string, grade string"


def orders(spark: SparkSession, num_orders: int) -> DataFrame:
    """Generate orders with IDs 1 to ``num_orders``, distributed evenly across customers."""
    return create_range_df(spark, "order_id", num_orders, first=1).selectExpr(
        "order_id",
        f"order_id % {NUM_CUSTOMERS} + 1 AS customer_id",
        "cast(5 + 13 * order_id % 5000 + order_id % 100 * 0.01 AS decimal(10,2)) AS amount",
    )


def enrollments(students_df: DataFrame) -> DataFrame:
    """Generate three enrollments per odd student ID, two per even ID, none for multiples of 10."""
    num_enrollments = F.expr("if(student_id % 10 = 0, 0, 2 + int(pmod(student_id, 2)))")
    # The patterns below have a period of 420. Applying the modulo first avoids integer overflow.
    step = F.expr("pmod(student_id, 420) + slot")
    exploded_df = explode_by_count(students_df, num_enrollments, "slot").withColumn(
        "step", step
    )
    return exploded_df.selectExpr(
        "student_id",
        "slot",
        "if(step % 21 = 0, 'DB', 'Course_' || (step % 20 + 1)) AS course",
        "substring('ABCD', int(step % 4) + 1, 1) AS grade",
    )
