"""Tests for stratified train/test splits."""

import math
from collections import Counter
from fractions import Fraction

import pytest

from tallyhouse.operators.sampling import stratified_split


def _get_test_split_ids(df, **kwargs):
    split_df = stratified_split(df, "id", "label", **kwargs)
    return {key for (key,) in split_df.where("subset = 'test'").select("id").collect()}


@pytest.mark.parametrize(
    "sizes",
    [
        {0: 7601, 1: 2400},
        {0: 1, 1: 1},
        {0: 3, 1: 3, 2: 3, None: 4},
        {0: 1},
        {},
        {None: 900, **{label: 1 + label % 9 for label in range(200)}},
    ],
)
def test_split_has_exact_size_and_preserves_class_proportions(table, sizes):
    labels = [label for label, size in sizes.items() for _ in range(size)]
    test_ids = _get_test_split_ids(table("id int, label int", enumerate(labels)))
    assert len(test_ids) == math.ceil(Fraction(len(labels), 5))
    class_counts = Counter(labels[key] for key in test_ids)
    for label, size in sizes.items():
        assert abs(class_counts[label] - len(test_ids) * size / len(labels)) < 1


def test_split_depends_on_seed_and_keys_but_not_partitioning(spark):
    df = spark.range(3000).selectExpr("id", "int(id % 4 = 0) AS label")
    test_ids = _get_test_split_ids(df)
    assert _get_test_split_ids(df.repartition(13)) == test_ids
    assert len(_get_test_split_ids(df, seed=43) & test_ids) < 0.3 * len(test_ids)
    assert 250 < sum(key < 1500 for key in test_ids) < 350


def test_high_cardinality_code_path_produces_same_split(spark, monkeypatch):
    df = spark.range(1001).selectExpr("id", "nullif(id * id % 13, 0) AS label")
    test_ids = _get_test_split_ids(df)
    monkeypatch.setattr("tallyhouse.operators.sampling._FEW_CLASSES", 1)
    assert _get_test_split_ids(df) == test_ids
