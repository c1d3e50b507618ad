"""Queries over the ``churn_customers`` table."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.metrics import classification_report
from tallyhouse.operators.profiling import profile_typed, shape
from tallyhouse.plans.churn import analysis, model
from tallyhouse.plans.churn.study import run_study
from tallyhouse.sources.reports import ReportStore
from tallyhouse.sources.tables import load_table
from tallyhouse.workspace import new_scratch_path


def churn_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full study and return its summary, including both p-values and the test set AUC."""
    store = ReportStore(spark, new_scratch_path(spark, "study"))
    return run_study(_load_customers(spark, data_dir), store).tables["summary"]


def churn_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer table's columns, data types and size."""
    return shape(_load_customers(spark, data_dir))


def churn_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing value counts for all columns and summary statistics for numeric ones."""
    return profile_typed(_load_customers(spark, data_dir))


def churn_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare churned and retained customers by count, share, mean charges and mean tenure."""
    return analysis.class_summary(_load_customers(spark, data_dir))


def churn_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quartiles, whiskers and outlier counts of monthly charges for each class."""
    return analysis.charge_boxes(_load_customers(spark, data_dir))


def churn_contract_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate contract type against churn."""
    return analysis.contract_crosstab(_load_customers(spark, data_dir))


def churn_charges_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on the mean monthly charges of churned vs. retained customers."""
    return analysis.charges_test(_load_customers(spark, data_dir))


def churn_contract_chi2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence between churn and contract type."""
    return analysis.contract_test(_load_customers(spark, data_dir))


def churn_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether monthly charges and contract type are significantly associated with churn."""
    customers = _load_customers(spark, data_dir)
    return analysis.summarize_significance_tests(
        analysis.charges_test(customers), analysis.contract_test(customers)
    )


def churn_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each numeric feature as a churn predictor."""
    return analysis.compute_univariate_aucs(_load_customers(spark, data_dir))


def churn_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall and F1 for the rule-based baseline."""
    predictions = analysis.predict_baseline(
        analysis.filter_labelled(_load_customers(spark, data_dir))
    )
    return classification_report(predictions, "churn", "predicted")


def churn_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80/20 train/test split of labelled customers, stratified by churn."""
    return model.split(_load_customers(spark, data_dir)).select(
        "customer_id", "churn", "subset"
    )


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for all customers, using a preprocessor fit on the labelled ones."""
    customers = _load_customers(spark, data_dir)
    features_df = (
        model.build_feature_preparation()
        .fit(analysis.filter_labelled(customers))
        .transform(customers)
    )
    z_score_columns = [f"z_{name}" for name in analysis.NUMERIC_INPUTS]
    return features_df.select("customer_id", *z_score_columns, "indicators")


def churn_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model and return each labelled customer's subset, probability and prediction."""
    split_df = model.split(_load_customers(spark, data_dir))
    scored = model.score(split_df, model.train(split_df))
    return scored.select("customer_id", "subset", "churn", "probability", "predicted")


def churn_score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all customers with a saved and reloaded model, and compare with the original scores."""
    customers = _load_customers(spark, data_dir)
    trained_model = model.train(model.split(customers))
    path = new_scratch_path(spark, "model")
    trained_model.save(path)
    original_scores = model.score(customers, trained_model).selectExpr(
        *customers.columns, "probability AS before"
    )
    return model.score(original_scores, PipelineModel.load(path)).selectExpr(
        "customer_id",
        "churn",
        "probability",
        "predicted",
        "abs(probability - before) <= 1e-9 AS same_as_trained",
    )


def _load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "churn_customers")
