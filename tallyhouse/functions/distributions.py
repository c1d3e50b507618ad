"""Tail probabilities that retain relative accuracy for very small p-values.

The special functions come from Apache Commons Math, which ships with Spark, so they run on the
executors without a Python UDF.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Above this threshold, dof / (dof + t^2) is so close to 1 that a double loses the precision of t.
_LARGE_DOF_THRESHOLD = 1e7


def chi_square_tail(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail probability of a chi-square ``statistic``, or 1 if ``dof`` is 0."""
    p_value = _call_special_function(
        "Gamma", "regularizedGammaQ", dof / 2, statistic / 2
    )
    return F.when(dof == 0, 1.0).when((dof > 0) & statistic.isNotNull(), p_value)


def student_t_two_sided(statistic: Column, dof: Column) -> Column:
    """Return the two-sided p-value of a Student's t ``statistic``."""
    t_squared = statistic * statistic
    half = F.lit(0.5)
    exact_p = _call_special_function(
        "Beta", "regularizedBeta", dof / (dof + t_squared), dof / 2, half
    )
    # Leading term of the normalizing transformation in Hill (1970), "Algorithm 395".
    approx_p = _call_special_function(
        "Gamma", "regularizedGammaQ", half, (dof - 0.5) * F.log1p(t_squared / dof) / 2
    )
    return F.when(
        statistic.isNotNull(),
        F.when(dof > _LARGE_DOF_THRESHOLD, approx_p).when(dof > 0, exact_p),
    )


def _call_special_function(java_class: str, method: str, *args: Column) -> Column:
    return F.reflect(
        F.lit(f"org.apache.commons.math3.special.{java_class}"),
        F.lit(method),
        *(arg.cast("double") for arg in args),
    ).cast("double")
