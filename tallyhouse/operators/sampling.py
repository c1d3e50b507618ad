"""Deterministic train/test splits."""

import math
from collections import defaultdict
from fractions import Fraction
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.draws import DEFAULT_SEED, DeterministicRandom
from tallyhouse.operators.joins import join_group_aggregates
from tallyhouse.operators.ordering import with_running_totals, with_row_number
from tallyhouse.operators.ranges import TARGET_RANGE_ROWS
from tallyhouse.operators.rows import compact_partitions
from tallyhouse.workspace import materialize

TEST_SHARE = Fraction(1, 5)

# Histograms are collected to the driver for up to this many classes. Above that, a rank-based
# fallback produces the same split.
_FEW_CLASSES = 200
_BIN_BITS = 9


def stratified_split(
    rows: DataFrame,
    key: str,
    label: str,
    test_fraction: Fraction = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``subset``, 'train' or 'test', with exact sizes and equal class proportions in both.

    The test set is ``test_fraction`` of the rows, rounded up, and each class is within one row of
    its proportional share. A class's test rows are those with the lowest seeded hash of their
    unique ``key``. A histogram of the hashes locates the cutoff, so only the one bin in 512 that
    contains it is sorted. The split is then a per-row predicate, independent of row order and
    partitioning. With hundreds of classes, all rows are ranked instead.
    """
    key_hash = DeterministicRandom(key, seed).bits("split")
    binned = rows.select(
        label,
        key,
        key_hash.alias("_lot"),
        F.shiftright(key_hash, 64 - _BIN_BITS).alias("_bin"),
    )
    histograms = _collect_histograms(binned, label)
    if len(histograms) > _FEW_CLASSES:
        return _split_by_rank(
            rows.withColumn("_lot", key_hash), key, label, test_fraction
        ).drop("_lot")
    cutoffs = _find_cutoff_bins(histograms, test_fraction)
    cutoff_bin = _map_class_values(
        label, {value: F.lit(bin_id) for value, (bin_id, _) in cutoffs.items()}
    )
    cutoff_rank = _map_class_values(
        label, {value: F.lit(count) for value, (_, count) in cutoffs.items()}
    )

    candidates = binned.where(F.col("_bin") == cutoff_bin)
    candidate_count = sum(
        histograms[value][bin_id] for value, (bin_id, _) in cutoffs.items()
    )
    num_ranges = 1 + candidate_count // TARGET_RANGE_ROWS
    if num_ranges > 1:
        candidates = materialize(compact_partitions(candidates))
    ranked = with_row_number(
        candidates, ["_lot", key], "_place", by=[label], ranges=num_ranges
    )
    is_test_by_class = {
        value: (key_hash < cutoff_hash)
        | ((key_hash == cutoff_hash) & (F.col(key) <= cutoff_key))
        for value, cutoff_key, cutoff_hash, *_ in ranked.where(
            F.col("_place") == cutoff_rank
        ).collect()
    }
    return rows.withColumn(
        "subset", _get_subset_label(_map_class_values(label, is_test_by_class))
    )


def _split_by_rank(
    rows: DataFrame, key: str, label: str, test_fraction: Fraction
) -> DataFrame:
    """Split each class by its ``_lot`` hash rank, with the quotas of :func:`_find_cutoff_bins`."""
    class_sizes = materialize(rows.groupBy(label).agg(F.expr("count(*) AS _size")))
    total = class_sizes.agg(F.sum("_size")).first()[0]
    fraction_sql = f"{math.ceil(total * test_fraction)}BD div {total}"
    quotas = with_running_totals(class_sizes, [label], {"_upto": "_size"}).select(
        label,
        F.expr(f"_upto * {fraction_sql} - (_upto - _size) * {fraction_sql} AS _quota"),
    )
    ranked = join_group_aggregates(
        with_row_number(rows, ["_lot", key], "_place", by=[label]), quotas, [label]
    )
    return ranked.withColumn(
        "subset", _get_subset_label(F.expr("_place <= _quota"))
    ).drop("_place", "_quota")


def _get_subset_label(is_test: Column) -> Column:
    return F.when(is_test.eqNullSafe(True), "test").otherwise("train")


def _collect_histograms(binned: DataFrame, label: str) -> dict[Any, dict[int, int]]:
    """Collect per-class bin counts, truncated once enough are read to exceed the class limit."""
    limit = _FEW_CLASSES << _BIN_BITS
    histograms: dict[Any, dict[int, int]] = defaultdict(dict)
    for value, bin_id, bin_size in (
        binned.groupBy(label, "_bin").count().limit(limit + 1).collect()
    ):
        histograms[value][bin_id] = bin_size
    return histograms


def _find_cutoff_bins(
    histograms: dict[Any, dict[int, int]], test_fraction: Fraction
) -> dict[Any, tuple[int, int]]:
    """Map each class to the bin where its test quota is reached and the row count taken from it."""
    total = sum(sum(bins.values()) for bins in histograms.values())
    test_total = math.ceil(total * test_fraction)
    cutoffs, previous_count = {}, 0
    for value in sorted(histograms, key=lambda value: (value is not None, value)):
        # Flooring the cumulative share makes the quotas sum to exactly the test total.
        cumulative_count = previous_count + sum(histograms[value].values())
        quota = (
            cumulative_count * test_total // total
            - previous_count * test_total // total
        )
        previous_count = cumulative_count
        for bin_id, bin_size in sorted(histograms[value].items()):
            if 0 < quota <= bin_size:
                cutoffs[value] = (bin_id, quota)
            quota -= bin_size
    return cutoffs


def _map_class_values(label: str, exprs_by_class: dict[Any, Column]) -> Column:
    cases = (
        F.when(F.col(label).eqNullSafe(value), result)
        for value, result in exprs_by_class.items()
    )
    return F.coalesce(*cases, F.lit(None))
