"""Hypothesis tests, computed from aggregates so that one job can test millions of groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.distributions import chi_square_tail, student_t_two_sided
from tallyhouse.operators.joins import join_group_aggregates
from tallyhouse.workspace import materialize

SIGNIFICANCE_LEVEL = 0.05


def welch_t_test(
    df: DataFrame, value: Column, is_first_sample: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Test whether two samples have different means, without assuming equal variances.

    ``is_first_sample`` is true for the first sample and false for the second. Nulls are ignored.
    The result has the grouping columns, ``first_size``, ``second_size``, ``first_mean``,
    ``second_mean``, ``t_stat`` (first minus second), ``dof`` and the two-sided ``p_value``. The
    last three are null if either sample has fewer than two values or both have zero variance.
    """
    samples = df.select(
        *by,
        F.when(is_first_sample, value).alias("first"),
        F.when(~is_first_sample, value).alias("second"),
    )
    # Merging partial variances can leave floating-point error even when all values are equal.
    sample_stats = samples.groupBy(*by).agg(
        *(
            F.expr(template.format(sample_name))
            for template in (
                "count({0}) AS {0}_size",
                "avg({0}) AS {0}_mean",
                "var_samp({0}) * if(min({0}) = max({0}), 0, 1) / count({0}) AS {0}_error",
            )
            for sample_name in ("first", "second")
        )
    )
    test_stats = sample_stats.selectExpr(
        "*", "nullif(first_error + second_error, 0) AS error"
    ).selectExpr(
        "* EXCEPT (first_error, second_error, error)",
        "(first_mean - second_mean) / sqrt(error) AS t_stat",
        """if(error IS NULL, NULL, 1 / (
            pow(first_error / error, 2) / (first_size - 1)
            + pow(second_error / error, 2) / (second_size - 1)
        )) AS dof""",
    )
    return test_stats.withColumn(
        "p_value", student_t_two_sided(F.col("t_stat"), F.col("dof"))
    )


def chi_square_uniform(
    counts: DataFrame, count_col: str, num_bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Test whether counts are uniformly distributed over ``num_bins`` bins.

    ``counts`` has one row per group and bin, and missing bins count as 0. The result has the
    grouping columns, ``total``, ``chi2`` and ``p_value``.
    """
    # sum((O - E)^2 / E) = (num_bins * sum(O^2) - total^2) / total. Decimals keep the difference exact.
    decimal_count = F.col(count_col).cast("decimal(18,0)")
    sums = counts.groupBy(*by).agg(
        F.sum(count_col).alias("total"),
        F.sum(decimal_count * decimal_count).alias("squares"),
    )
    numerator_sql = f"{num_bins:d} * squares - cast(total AS decimal(18,0)) * cast(total AS decimal(18,0))"
    test_stats = sums.withColumn(
        "chi2", F.expr(f"try_divide(double({numerator_sql}), total)")
    ).drop("squares")
    return test_stats.withColumn(
        "p_value", chi_square_tail(F.col("chi2"), F.lit(num_bins - 1))
    )


def chi_square_independence(
    df: DataFrame, first_col: str, second_col: str
) -> DataFrame:
    """Test whether two categorical columns are independent, ignoring rows with a null in either.

    The result is one row of ``total``, ``chi2``, ``dof`` and ``p_value``. Yates's continuity
    correction is applied to a 2x2 contingency table.
    """
    cells = materialize(
        df.groupBy(first_col, second_col).count().dropna().toDF("a", "b", "observed")
    )
    with_marginals = cells
    for axis in "ab":
        sums = cells.groupBy(axis).agg(
            F.expr(f"double(sum(observed)) AS {axis}_total"),
            F.expr(f"count(*) AS {axis}_cells"),
        )
        with_marginals = join_group_aggregates(with_marginals, sums, [axis])
    with_expected = with_marginals.withColumn(
        "total", cells.selectExpr("sum(observed)").scalar()
    ).selectExpr("*", "a_total * b_total / total AS expected")
    # Each of a level's n cells has weight 1 / n, so the weights sum to the number of levels.
    sums = with_expected.selectExpr(
        "coalesce(sum(observed), 0) AS total",
        "count(*) AS cells",
        "round(sum(1 / a_cells)) AS a_levels",
        "round(sum(1 / b_cells)) AS b_levels",
        "sum(pow(observed - expected, 2) / expected) AS from_filled",
        "sum(observed - expected) AS from_empty",
        "max(abs(observed - expected)) AS gap",
    )
    # Empty cells need no rows: each contributes its expected count, and these sum to the total minus
    # the non-empty cells' expected counts. In a 2x2 table, |O - E| is the same for all four cells.
    test_stats = sums.selectExpr(
        "total",
        "from_filled + if(cells < a_levels * b_levels, from_empty, 0) AS plain",
        "int((a_levels - 1) * (b_levels - 1)) AS dof",
        "if(gap > 0.5, pow(1 - 0.5d / gap, 2), 0) AS yates",
    ).selectExpr(
        "total",
        "plain * CASE dof WHEN 0 THEN 0 WHEN 1 THEN yates ELSE 1 END AS chi2",
        "dof",
    )
    return test_stats.withColumn(
        "p_value", chi_square_tail(F.col("chi2"), F.col("dof"))
    )
