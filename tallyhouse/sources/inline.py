"""DataFrames built from ranges and literal values."""

import json
import math
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

_ROWS_PER_TASK = 2_000_000


def create_range_df(
    spark: SparkSession, column_name: str, num_rows: int, first: int = 0
) -> DataFrame:
    """Create a column of consecutive integers, scaling the partition count with ``num_rows``."""
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / _ROWS_PER_TASK)
    )
    return spark.range(first, first + num_rows, numPartitions=num_partitions).toDF(
        column_name
    )


def create_inline_table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    """Create a small DataFrame of strings, numbers or booleans, such as a lookup table.

    Unlike ``createDataFrame``, this embeds the rows in the query plan. Reading them needs no
    Python worker, and the optimizer knows that the table is small.
    """
    row_type = StructType.fromDDL(schema)
    records_json = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows]
    )
    return spark.sql("VALUES (0)").select(
        F.inline(F.from_json(F.lit(records_json), ArrayType(row_type)))
    )
