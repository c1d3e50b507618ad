"""Check churn hypothesis tests against reference statistics and the model on held-out customers."""

import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tallyhouse.plans.churn import analysis, model, queries
from tallyhouse.plans.churn.study import run_study
from tallyhouse.sources.reports import ReportStore
from tallyhouse.sources.tables import load_table
from tests.support import plain_statistics
from tests.support.comparison import assert_same_rows, collect_rows
from tests.support.folders import read_table, write_tables
from tests.support.odd_rows import CHURN_CUSTOMERS


def _expected_charges_t_test(data_dir):
    customers = read_table(data_dir, "churn_customers")
    with_charges = [c for c in customers if c["monthly_charges"] is not None]
    samples = (
        [c["monthly_charges"] for c in with_charges if c["churn"] == label]
        for label in (1, 0)
    )
    return plain_statistics.welch(
        *(list(filter(math.isfinite, sample)) for sample in samples)
    )


def _expected_contract_chi_square(data_dir):
    pairs = [
        (c["contract"], c["churn"]) for c in read_table(data_dir, "churn_customers")
    ]
    return plain_statistics.chi_square_independence_test(
        [p for p in pairs if p[0] is not None and p[1] in (0, 1)]
    )


def test_charges_t_test_matches_reference(spark, data_dir):
    assert_same_rows(
        queries.churn_charges_ttest(spark, data_dir),
        [_expected_charges_t_test(data_dir)],
    )


def test_contract_chi_square_matches_reference(spark, data_dir):
    assert_same_rows(
        queries.churn_contract_chi2(spark, data_dir),
        [_expected_contract_chi_square(data_dir)],
    )


def test_findings_format_small_p_values_in_scientific_notation(spark, sample_dir):
    assert_same_rows(
        queries.churn_findings(spark, sample_dir).select(
            "factor", "p_text", "significant"
        ),
        [
            (
                "monthly_charges",
                f"{_expected_charges_t_test(sample_dir)[-1]:.2e}",
                True,
            ),
            ("contract", f"{_expected_contract_chi_square(sample_dir)[-1]:.2e}", True),
        ],
    )


def test_shape_reports_schema_and_row_count(spark, odd_dir):
    columns = load_table(spark, odd_dir, "churn_customers").dtypes
    expected = [
        (i, *column, len(CHURN_CUSTOMERS)) for i, column in enumerate(columns, start=1)
    ]
    assert_same_rows(queries.churn_shape(spark, odd_dir), expected)


def test_saved_model_outperforms_single_features_on_test_set(
    spark, sample_dir, tmp_path
):
    customers_df = load_table(spark, sample_dir, "churn_customers")
    study = run_study(customers_df, ReportStore(spark, str(tmp_path)))
    summary = study.tables["summary"].first()

    loaded_model = PipelineModel.load(study.model_path)
    test_df = model.split(customers_df).where("subset = 'test'")
    scored_pdf = (
        loaded_model.stages[0]
        .transform(model.score(test_df, loaded_model))
        .drop("features")
        .toPandas()
    )
    model_auc, *feature_aucs = (
        plain_statistics.pairwise_auc(scored_pdf[column], scored_pdf.churn)
        for column in (
            "probability",
            *(f"z_{name}" for name in analysis.NUMERIC_INPUTS),
        )
    )
    assert model_auc > max(max(auc, 1 - auc) for auc in feature_aucs)

    assert summary.auc == pytest.approx(model_auc, abs=1e-12)
    assert summary.test_rows == len(scored_pdf) == math.ceil(summary.customers / 5)
    assert summary.train_rows == summary.customers - summary.test_rows
    assert summary.t_p == pytest.approx(
        _expected_charges_t_test(sample_dir)[-1], rel=1e-8, abs=0
    )
    assert summary.chi2_p == pytest.approx(
        _expected_contract_chi_square(sample_dir)[-1], rel=1e-8, abs=0
    )
    assert summary.passed
    accuracy = (
        study.tables["test_report"].where("row_label = 'accuracy'").first().f1_score
    )
    assert accuracy == pytest.approx((scored_pdf.predicted == scored_pdf.churn).mean())


def test_reloaded_model_gives_same_scores_for_edge_case_customers(spark, odd_dir):
    scored_rows = queries.churn_score_saved_model(spark, odd_dir).collect()
    assert len(scored_rows) == len(CHURN_CUSTOMERS)
    assert all(row.same_as_trained and 0 <= row.probability <= 1 for row in scored_rows)


def test_predictions_cover_labelled_customers(spark, odd_dir):
    # Scoring must also work in a session that has already run a query with an Observation.
    spark.range(1).observe(Observation(), F.count("*")).collect()
    scored_df = queries.churn_forest_predictions(spark, odd_dir)
    split_df = queries.churn_stratified_split(spark, odd_dir)
    assert_same_rows(scored_df.select(*split_df.columns), collect_rows(split_df))
    assert all(row.predicted == (row.probability > 0.5) for row in scored_df.collect())


def test_training_is_independent_of_test_rows_and_partitioning(spark, sample_dir):
    split_df = model.split(load_table(spark, sample_dir, "churn_customers"))
    overrides = {
        "churn": "1 - churn",
        "monthly_charges": "1e6",
        "contract": "'invented'",
    }
    modified_df = split_df.repartition(3).withColumns(
        {
            name: F.expr(f"if(subset = 'test', {expr}, {name})")
            for name, expr in overrides.items()
        }
    )
    baseline_scores_df, modified_scores_df = (
        model.score(split_df, model.train(input_df, model.ForestSettings(trees=5)))
        for input_df in (split_df, modified_df)
    )
    assert_same_rows(baseline_scores_df, collect_rows(modified_scores_df))


def test_row_limited_forest_scores_all_rows_and_outperforms_single_features(
    spark, sample_dir
):
    split_df = model.split(load_table(spark, sample_dir, "churn_customers"))
    small_forest = model.train(
        split_df, model.ForestSettings(trees=3, max_rows=20)
    ).stages[-1]
    assert small_forest.totalNumNodes == 3

    fitted_model = model.train(split_df, model.ForestSettings(trees=50, max_rows=1000))
    scored_pdf = model.score(split_df, fitted_model).toPandas()
    assert len(scored_pdf) == split_df.count() and scored_pdf.probability.notna().all()
    test_pdf = scored_pdf[scored_pdf.subset == "test"].fillna(0)
    model_auc, *feature_aucs = (
        plain_statistics.pairwise_auc(test_pdf[column], test_pdf.churn)
        for column in ("probability", *analysis.NUMERIC_INPUTS)
    )
    assert model_auc > max(max(auc, 1 - auc) for auc in feature_aucs)


def test_study_does_not_pass_on_empty_input(spark, empty_dir):
    assert_same_rows(
        queries.churn_study(spark, empty_dir), [(0, *[None] * 3, 0, 0, None, False)]
    )
    assert queries.churn_forest_predictions(spark, empty_dir).isEmpty()


@pytest.mark.parametrize(
    "labels, probability", [([None, 1], 0.5), ([0] * 3, 0.0), ([1] * 3, 1.0)]
)
def test_training_handles_fewer_than_two_classes(spark, tmp_path, labels, probability):
    customers = [
        (*customer[:-1], label) for customer, label in zip(CHURN_CUSTOMERS, labels)
    ]
    data_dir = write_tables(tmp_path, churn_customers=customers)
    scored_df = queries.churn_score_saved_model(spark, data_dir)
    assert_same_rows(scored_df.select("probability"), [(probability,)] * len(labels))
