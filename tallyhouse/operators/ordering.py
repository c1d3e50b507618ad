"""Running totals, row numbers and moving frames over sequences of any length.

A window sends each of its partitions to one task, which rules it out for a whole table and for a
group that holds a large share of one. Here the rows are cut into ranges of (group, sort key) that
are of similar size, so a hot group simply spans more ranges. Windows run inside the ranges, after
a single shuffle. What a range must know about earlier ones comes from a table with a few rows per
range, whose size ``MAX_RANGES`` bounds.

The input is scanned more than once. Materialize it first if it is costly to compute or could come
out differently a second time.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.ranges import Ranges, SortKey


def with_row_number(
    rows: DataFrame,
    order_by: Sequence[SortKey | str],
    name: str,
    *,
    by: Sequence[str] = (),
    ranges: int | None = None,
) -> DataFrame:
    """Number the rows of each group from 1, as a bigint. See :func:`accumulate`."""
    return with_running_totals(rows, order_by, {name: F.lit(1)}, by=by, ranges=ranges)


def with_running_totals(
    rows: DataFrame,
    order_by: Sequence[SortKey | str],
    totals: Mapping[str, Column | str],
    *,
    by: Sequence[str] = (),
    moving: Mapping[str, Column] | None = None,
    preceding: int = 0,
    ranges: int | None = None,
) -> DataFrame:
    """Add running totals, and moving aggregates if wanted, along the rows of each group.

    Args:
        order_by: The sort keys. They should tell a group's rows apart, as ties share a range.
        totals: New column name to the value that it sums up to and including the row. Nulls are
            skipped, and a total is null until its first value.
        by: Columns whose values start a sequence of their own. Null is a value.
        moving: New column name to an aggregate over the row and the ``preceding`` ones before it.
        ranges: How many ranges to cut. By default this follows from the row count.
    """
    keys = [SortKey.of(key) for key in order_by]
    cut = Ranges.of(rows, [*map(SortKey, by), *keys], ranges, preceding)
    is_split = cut.cuts is not None
    addends = {
        name: F.col(v) if isinstance(v, str) else v for name, v in totals.items()
    }

    framed = cut.rows.withColumn("_own", F.lit(True))
    if is_split and preceding:
        # The rows at the end of a range are lent to the next, for its first moving frames.
        copies = F.expr("explode(if(_in_tail, array(true, false), array(true)))")
        framed = framed.withColumn("_own", copies)
        framed = framed.withColumn("_range", F.expr("if(_own, _range, _range + 1)"))
    framed = framed.withColumns(
        {n: F.when(F.col("_own"), value) for n, value in addends.items()}
    )
    sequence = _ordered_window(["_range", *by], keys)
    columns = {name: F.sum(name).over(_cumulative_window(sequence)) for name in totals}
    for name, aggregate in (moving or {}).items():
        columns[name] = aggregate.over(
            sequence.rowsBetween(-preceding, Window.currentRow)
        )
    result = framed.withColumns(columns).where("_own")

    if is_split and totals:
        result = _add_range_offsets(result, cut.in_cut_groups(by), by, addends)
    return result.select(*rows.columns, *columns)


def find_first_exceeding_share(
    rows: DataFrame,
    order_by: Sequence[SortKey | str],
    value: str,
    share: Fraction = Fraction(1, 2),
    *,
    ranges: int | None = None,
) -> DataFrame:
    """Find the first row whose ``running_total`` is above ``share`` of the ``grand_total``.

    Values may be negative, so the total can cross the mark more than once or never. Sums per range
    show where the first crossing can lie, and only the rows of those ranges are sorted.
    """
    keys = [SortKey.of(key) for key in order_by]
    ranged = Ranges.of(rows, keys, ranges).rows
    total_type = rows.agg(F.sum(value)).schema[0].dataType

    def beyond_mark(total: str) -> Column:
        return F.expr(
            f"({total}) * {share.denominator} > grand_total * {share.numerator}"
        )

    earlier = _preceding_ranges_window(by=())
    candidates = (
        ranged.groupBy("_range")
        .agg(
            F.sum(value).alias("_sum"),
            F.sum(F.greatest(value, F.lit(0))).alias("_rise"),
        )
        .withColumn("_before", F.sum("_sum").over(earlier))
        .withColumn("grand_total", F.expr("sum(_sum) OVER ()").cast(total_type))
        .withColumn(
            "_crossed", F.max(beyond_mark("zeroifnull(_before) + _sum")).over(earlier)
        )
        .where(
            F.expr("_crossed IS NOT TRUE") & beyond_mark("zeroifnull(_before) + _rise")
        )
    )
    return (
        ranged.join(F.broadcast(candidates), "_range")
        .withColumn(
            "_own",
            F.sum(value).over(_cumulative_window(_ordered_window(["_range"], keys))),
        )
        .withColumn("running_total", _null_safe_add("_own", "_before").cast(total_type))
        .where(beyond_mark("running_total"))
        .orderBy(*(key.order() for key in keys))
        .limit(1)
        .select(*rows.columns, "running_total", "grand_total")
    )


def _add_range_offsets(
    result: DataFrame,
    cut_groups: DataFrame,
    by: Sequence[str],
    addends: Mapping[str, Column],
) -> DataFrame:
    """Raise each range's own totals by what its group had gathered in the ranges before."""
    before = [
        F.sum(F.sum(value)).over(_preceding_ranges_window(by)).alias(f"_before_{name}")
        for name, value in addends.items()
    ]
    # At most two groups per range touch a cut, which bounds the broadcast.
    carried = F.broadcast(cut_groups.groupBy("_range", *by).agg(*before))
    return null_safe_join(result, carried, ["_range", *by]).withColumns(
        {
            name: _null_safe_add(name, f"_before_{name}").cast(
                result.schema[name].dataType
            )
            for name in addends
        }
    )


def _ordered_window(partition: Sequence[str], keys: Sequence[SortKey]) -> WindowSpec:
    return Window.partitionBy(*partition).orderBy(*(key.order() for key in keys))


def _cumulative_window(sequence: WindowSpec) -> WindowSpec:
    return sequence.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_ranges_window(by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _null_safe_add(first: str, second: str) -> Column:
    """Add two partial sums, of which either may be null for want of values."""
    return F.coalesce(F.col(first) + F.col(second), first, second)
