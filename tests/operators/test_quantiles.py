"""Tests comparing exact and approximate quantiles with NumPy."""

from random import Random

import numpy as np
import pytest

from tallyhouse.operators.quantiles import Frequencies, approximate_quantiles
from tests.support.comparison import assert_same_rows

PROBABILITIES = {"lowest": 0.0, "q1": 0.25, "median": 0.5, "p90": 0.9, "highest": 1.0}


@pytest.fixture(scope="module")
def groups():
    rng = Random(3)
    return {
        "even": [1.0, 2.0, 3.0, 4.0],
        "single": [-7.5],
        None: [0.0, -0.0, 5e-324, -1e300, 1e300, -1.0],
        "ties": [2.0] * 500 + [9.0] * 3,
        "wide": [rng.gauss(0, 1) * 10 ** rng.randint(-8, 8) for _ in range(3000)],
        "crowded": [1e9 + rng.random() for _ in range(12_000)],
    }


@pytest.fixture
def values(table, groups):
    non_null_rows = [
        (name, value) for name, group_values in groups.items() for value in group_values
    ]
    return table(
        "name string, value double", [*non_null_rows, ("even", None), ("unknown", None)]
    )


@pytest.mark.parametrize("in_memory", [0, 1_000_000])
def test_in_memory_and_distributed_quantiles_are_exact(values, groups, in_memory):
    result_df = Frequencies.of(values, ["name"]).quantiles(
        PROBABILITIES, in_memory=in_memory
    )
    expected = {
        name: np.quantile(v, list(PROBABILITIES.values())) for name, v in groups.items()
    }
    actual = {name: quantiles for name, *quantiles in result_df.collect()}
    assert actual.keys() == expected.keys()
    for name, quantiles in actual.items():
        assert quantiles == pytest.approx(expected[name], rel=1e-14, abs=0)


@pytest.mark.parametrize("in_memory", [0, 1_000_000])
def test_moments_are_numerically_stable_for_large_values(table, in_memory):
    rows = [("far", 1e9 + n) for n in (0.0, 1.0, 1.0, 2.0)] + [("flat", 0.1)] * 3
    rows += [(None, 2.0), (None, None), ("unknown", None)]
    frequencies = Frequencies.of(table("name string, value double", rows), ["name"])
    summary_df = frequencies.describe({"median": 0.5}, in_memory=in_memory)
    assert frequencies.counted == len(rows)
    assert set(
        summary_df.select(
            "name", "mean", "size", "nulls", "squares", "median"
        ).collect()
    ) == {
        ("far", 1e9 + 1, 4, 0, 2.0, 1e9 + 1),
        ("flat", 0.1, 3, 0, 0.0, 0.1),
        (None, 2.0, 1, 1, 0.0, 2.0),
    }


def test_approximate_quantiles_have_bounded_rank_error(values, groups):
    result_df = approximate_quantiles(
        values, ["name"], "value", {"q": 0.3}, rank_error=0.003
    )
    for name, estimate in result_df.collect():
        group_values = np.array(groups[name])
        assert np.sum(group_values < estimate) <= 0.31 * len(group_values)
        assert np.sum(group_values <= estimate) >= 0.29 * len(group_values)
