"""Tests for the physical plan properties that the operators need to scale on a large cluster."""

import re

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.sources import files
from tests.support.plans import physical_plan


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_scores,
        queries.toxicity_scores,
        queries.language_predictions,
        queries.benchmark_leaks,
    ],
)
def test_scoring_uses_single_scan_and_no_shuffle(spark, sample_dir, monkeypatch, query):
    monkeypatch.setattr("tallyhouse.operators.rows.fills_the_cluster", lambda df: True)
    plan = physical_plan(query(spark, sample_dir))
    assert plan.count("FileScan") == plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_url_filter_and_license_scan_use_no_python_udfs(spark, sample_dir, monkeypatch):
    plans, original_store = [], files.store

    def store_spy(df, path):
        plans.append(physical_plan(df))
        return original_store(df, path)

    monkeypatch.setattr(files, "store", store_spy)
    files_df = spark.range(3).selectExpr(
        "id AS doc_id", "'a/LICENSE' AS path", "string(id) AS text"
    )
    result_dfs = [queries.url_verdicts(spark, sample_dir), scan_licenses(files_df)]
    assert len(plans) > len(result_dfs)
    for plan in [*plans, *map(physical_plan, result_dfs)]:
        assert not re.search(
            "Cartesian|NestedLoop|Python|Arrow|Pandas|ExistingRDD", plan
        )
