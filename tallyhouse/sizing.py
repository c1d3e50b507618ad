"""Compare estimated DataFrame sizes with session thresholds without running a job.

Sizes come from optimizer statistics, which are based on file sizes and do not account for filters
or aggregations. They measure compressed bytes and ignore rows added by ``explode``, so use them on
stored tables, and leave headroom for decompression in the broadcast threshold, as Spark's default
does.
"""

import re

from pyspark.sql import DataFrame, SparkSession

_BYTE_UNITS = ("", "k", "m", "g", "t", "p")


def fits_broadcast(df: DataFrame) -> bool:
    """Tell whether rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = _get_conf_bytes(df.sparkSession, "spark.sql.autoBroadcastJoinThreshold")
    return _estimate_size_bytes(df) <= threshold


def fills_the_cluster(df: DataFrame) -> bool:
    """Return whether the estimated size is at least one full input partition per core."""
    spark = df.sparkSession
    partition_bytes = _get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
    return (
        _estimate_size_bytes(df)
        >= spark.sparkContext.defaultParallelism * partition_bytes
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions, before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def _get_conf_bytes(spark: SparkSession, key: str) -> int:
    number, unit = re.match(
        r"\s*(-?[0-9]+)([kmgtp]?)", spark.conf.get(key).lower()
    ).groups()
    return int(number) * 1024 ** _BYTE_UNITS.index(unit)


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
