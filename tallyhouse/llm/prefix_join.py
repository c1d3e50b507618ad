"""A sort-merge range join of keys with the prefixes that they start with, in built-in functions.

The keys that start with a prefix form an interval in byte order, and two such intervals are nested
or apart. Sorted together with the keys, an interval's ends push it on a stack and pop it again.
The running sum of pushes and pops is the stack's depth, and the entry at any level is the one last
pushed to it.

The sorted order is cut into ranges of similar size that are swept side by side. Each gets a copy
of the prefixes that overlap it. Neither side is broadcast, and a hot key spans several ranges.

``points`` has a text column ``key`` and no repeated rows. ``prefixes`` has a unique ``prefix`` and
a non-null ``entry``. Both are scanned more than once.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.operators.ranges import Ranges, SortKey, sample_range_boundaries

_SORT_KEYS = [SortKey("position"), SortKey("tie")]
# No UTF-8 text holds the byte FF, so this sorts after every key that starts with the prefix.
_START = "binary(prefix)"
_END = "concat(binary(prefix), X'FF')"


def join_all_prefixes(
    points: DataFrame, prefixes: DataFrame, max_depth: int, ranges: int | None = None
) -> DataFrame:
    """Give each point once with the ``entry`` of each of its at most ``max_depth`` prefixes."""
    levels = [
        _last_pushed_entry(F.col("depth") == level).over(_cumulative_window("_range"))
        for level in range(1, max_depth + 1)
    ]
    stacks = _build_sweep_events(points, prefixes, ranges).withColumn(
        "stack", F.array(*levels)
    )
    active = F.explode(F.slice("stack", 1, F.col("depth").cast("int")))
    return stacks.where("step = 0").select("point.*", active.alias("entry"))


def join_longest_prefix(
    points: DataFrame, prefixes: DataFrame, ranges: int | None = None
) -> DataFrame:
    """Give each point that has a prefix with the ``entry`` of the longest, the top of the stack."""
    top = _last_pushed_entry(F.lit(True)).over(_cumulative_window("_range", "depth"))
    enclosed = (
        _build_sweep_events(points, prefixes, ranges)
        .where("depth > 0")
        .withColumn("entry", top)
    )
    return enclosed.where("step = 0").select("point.*", "entry")


def _build_sweep_events(
    points: DataFrame, prefixes: DataFrame, ranges: int | None
) -> DataFrame:
    """Give pushes (``step`` 1), points (0) and pops (-1), with the stack's ``depth`` after each."""
    payload = F.struct(*(column for column in points.columns if column != "key"))
    probes = points.select(
        F.col("key").cast("binary").alias("position"),
        F.xxhash64(payload).alias("tie"),
        F.lit(0).alias("step"),
        payload.alias("point"),
    )

    def at(intervals: DataFrame, position: str) -> DataFrame:
        """Place one end of the intervals, before any point at the same position."""
        return intervals.withColumns(
            {"position": F.expr(position), "tie": F.expr("bigint(NULL)")}
        )

    everything = probes.unionByName(at(prefixes, _START), allowMissingColumns=True)
    cuts = sample_range_boundaries(everything, _SORT_KEYS, ranges)
    spans = prefixes
    for name, position in (("first_range", _START), ("last_range", _END)):
        spans = Ranges.at(at(spans, position), _SORT_KEYS, cuts).rows.withColumnRenamed(
            "_range", name
        )
    copies = spans.withColumn(
        "_range", F.explode(F.sequence("first_range", "last_range"))
    )
    ends = copies.selectExpr(
        "_range",
        f"stack(2, {_START}, 1, entry, {_END}, -1, NULL) AS (position, step, entry)",
    )
    events = Ranges.at(probes, _SORT_KEYS, cuts).rows.unionByName(
        ends, allowMissingColumns=True
    )
    return events.withColumn("depth", F.sum("step").over(_cumulative_window("_range")))


def _last_pushed_entry(condition: Column) -> Column:
    return F.last(F.when(condition, F.col("entry")), ignorenulls=True)


def _cumulative_window(*partition: str) -> WindowSpec:
    ordered = Window.partitionBy(*partition).orderBy(
        *(key.order() for key in _SORT_KEYS)
    )
    return ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
