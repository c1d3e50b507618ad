"""Tests for tail probabilities, checked against numerical integration and closed forms."""

import math
from itertools import product

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.distributions import chi_square_tail, student_t_two_sided
from tests.support import plain_statistics


def _evaluate(table, function, cases):
    input_df = table("statistic double, dof double", cases)
    return input_df.select("*", function(F.col("statistic"), F.col("dof"))).collect()


def test_t_tail_is_accurate_for_tiny_p_values(table):
    cases = product((0.0, -0.3, 2.0, 9.0, 30.0), (1.0, 2.5, 10.0, 800.0, 1e5))
    for t, dof, p in _evaluate(table, student_t_two_sided, cases):
        assert p == pytest.approx(
            plain_statistics.t_two_sided_p_value(t, dof), rel=1e-8, abs=0
        )


def test_t_tail_converges_to_normal_for_large_dof(table):
    for t, _, p in _evaluate(
        table, student_t_two_sided, product((1e-4, 1.0, 8.0), (1e13,))
    ):
        assert p == pytest.approx(math.erfc(t / math.sqrt(2)), rel=1e-8, abs=0)


def test_t_tail_is_continuous_at_approximation_threshold(table):
    below, above = _evaluate(table, student_t_two_sided, [(20.0, 1e7), (20.0, 1e7 + 1)])
    assert below[2] == pytest.approx(above[2], rel=1e-6, abs=0)


def test_chi_square_tail_is_accurate_for_tiny_p_values(table):
    cases = product((0.0, 0.4, 6.0, 320.0, 1200.0), (1.0, 2.0, 6.0, 11.0))
    for chi2, dof, p in _evaluate(table, chi_square_tail, cases):
        assert p == pytest.approx(
            plain_statistics.chi_square_p_value(chi2, dof), rel=1e-8, abs=0
        )


def test_handles_extreme_and_null_inputs(table):
    cases = [(None, 3.0), (1.0, None), (1e12, 1000.0)]
    for function in (student_t_two_sided, chi_square_tail):
        assert [p for *_, p in _evaluate(table, function, cases)] == [None, None, 0.0]
    assert _evaluate(table, chi_square_tail, [(0.0, 0.0)])[0][2] == 1.0
