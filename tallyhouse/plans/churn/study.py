"""End-to-end churn study: EDA, significance tests, model training, evaluation and persistence."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.metrics import classification_report, roc_auc
from tallyhouse.operators.profiling import profile_typed
from tallyhouse.operators.significance import SIGNIFICANCE_LEVEL
from tallyhouse.plans.churn import analysis, model
from tallyhouse.session import run_concurrently
from tallyhouse.sources.filesystem import overwriting
from tallyhouse.sources.reports import ReportStore, current_run_stamp
from tallyhouse.workspace import materialize

logger = logging.getLogger(__name__)

_EDA_BUILDERS = {
    "profile": profile_typed,
    "classes": analysis.class_summary,
    "charge_boxes": analysis.charge_boxes,
    "contracts": analysis.contract_crosstab,
    "charges_test": analysis.charges_test,
    "contract_test": analysis.contract_test,
}


@dataclass(frozen=True)
class StudyResult:
    """The saved outputs of a study run.

    Attributes:
        tables: The EDA and evaluation tables, and the single-row ``summary``.
        model_path: Path to the fitted pipeline, for use with ``PipelineModel.load``.
    """

    tables: dict[str, DataFrame]
    model_path: str


def run_study(
    customers: DataFrame,
    store: ReportStore,
    stamp: str | None = None,
    settings: model.ForestSettings = model.ForestSettings(),
) -> StudyResult:
    """Run the study and save its tables and model under the run timestamp ``stamp``.

    The summary's ``passed`` column is true if both associations are significant and the model's
    test set AUC is above 0.5.
    """
    stamp = stamp or current_run_stamp()
    # Each step rescans a few columns, which is much cheaper from Parquet than from text files.
    customers = materialize(customers)
    eda_tables, model_result = run_concurrently(
        store.spark,
        [
            partial(_run_eda, customers, store, stamp),
            partial(_train_and_evaluate, customers, store, stamp, settings),
        ],
    )
    tables = {**eda_tables, **model_result.tables}
    tables["summary"] = store.save("summary", stamp, _summarize(tables))
    logger.info("Stored the churn study of %s in %s", stamp, store.folder)
    return StudyResult(tables, model_result.model_path)


def _run_eda(
    customers: DataFrame, store: ReportStore, stamp: str
) -> dict[str, DataFrame]:
    return store.save_all(
        stamp, {name: build(customers) for name, build in _EDA_BUILDERS.items()}
    )


def _train_and_evaluate(
    customers: DataFrame, store: ReportStore, stamp: str, settings: model.ForestSettings
) -> StudyResult:
    split_df = model.split(customers, settings.seed)
    trained_model = model.train(split_df, settings)
    model_path = store.path("model", stamp)
    with overwriting(store.spark, model_path) as target_path:
        trained_model.save(target_path)
    scored = model.score(split_df.where("subset = 'test'"), trained_model)
    predictions = materialize(scored.select("churn", "probability", "predicted"))
    tables = {
        "split": split_df.selectExpr(
            "count(*) AS customers",
            "avg(churn) AS churn_rate",
            "count_if(subset = 'train') AS train_rows",
            "count_if(subset = 'test') AS test_rows",
        ),
        "test_auc": roc_auc(predictions, "probability", "churn"),
        "test_report": classification_report(predictions, "churn", "predicted"),
    }
    return StudyResult(store.save_all(stamp, tables), model_path)


def _summarize(tables: dict[str, DataFrame]) -> DataFrame:
    metrics = tables["split"].select(
        "customers",
        "churn_rate",
        tables["charges_test"].select("p_value").scalar().alias("t_p"),
        tables["contract_test"].select("p_value").scalar().alias("chi2_p"),
        "train_rows",
        "test_rows",
        tables["test_auc"].select("auc").scalar().alias("auc"),
    )
    pass_condition = (
        f"t_p < {SIGNIFICANCE_LEVEL} AND chi2_p < {SIGNIFICANCE_LEVEL} AND auc > 0.5"
    )
    return metrics.withColumn("passed", F.expr(f"({pass_condition}) IS TRUE"))
