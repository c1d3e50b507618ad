"""Tests for feature preparation with low- and high-cardinality categorical columns."""

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.linalg import SparseVector

from tallyhouse.operators.features import FeaturePreparation


@pytest.mark.parametrize("levels", [12, 10_001])
def test_one_hot_encodes_every_level_after_save_and_load(
    spark, table, tmp_path, levels
):
    train_df = spark.range(levels).selectExpr(
        "5d AS x", "id AS code", "if(id = 0, NULL, 'a') AS kind"
    )
    stage = FeaturePreparation(["x"], ["code", "kind"])
    Pipeline(stages=[stage]).fit(train_df).save(str(tmp_path / "model"))

    rows = [(7.0, 10, "a"), (8.0, levels - 1, None), (9.0, None, "new")]
    model = PipelineModel.load(str(tmp_path / "model"))
    prepared_df = model.transform(
        table("x double, code long, kind string", rows)
    ).orderBy("x")
    for row, active_indices in zip(
        prepared_df.collect(), [[10, levels], [levels - 1, levels + 1], []], strict=True
    ):
        assert row.indicators == [
            int(index in active_indices) for index in range(levels + 2)
        ]
        assert row.features == SparseVector(
            levels + 3, {0: row.x - 5, **{i + 1: 1 for i in active_indices}}
        )
