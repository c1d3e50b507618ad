"""Exact evaluation metrics for classification scores and predictions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ordering import with_running_totals
from tallyhouse.sources.inline import create_inline_table
from tallyhouse.workspace import materialize


def roc_auc(df: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Return ``positives``, ``negatives`` and the area under the ROC curve, ``auc``, per group.

    AUC is the fraction of positive (label 1) and negative (label 0) pairs in which the positive
    scores higher, with ties counting as half. It is computed from a cumulative count of negatives
    over the distinct scores, without generating the pairs. Rows with a null score are ignored.
    """
    counts_by_score = materialize(
        df.groupBy(*by, F.col(score).alias("score")).agg(
            F.count_if(F.col(label) == 1).alias("ones"),
            F.count_if(F.col(label) == 0).alias("zeros"),
        )
    )
    # Keep null scores with zero counts, so a group with only null scores still gets an output row.
    valid_counts = counts_by_score.withColumns(
        {name: F.expr(f"if(score IS NULL, 0, {name})") for name in ("ones", "zeros")}
    )
    cumulative_counts = with_running_totals(
        valid_counts, ["score"], {"zeros_upto": "zeros"}, by=by
    )
    return cumulative_counts.groupBy(*by).agg(
        F.expr("coalesce(sum(ones), 0) AS positives"),
        F.expr("coalesce(sum(zeros), 0) AS negatives"),
        F.expr(
            "try_divide(sum(ones * (zeros_upto - zeros / 2)), double(sum(ones)) * sum(zeros))"
        ).alias("auc"),
    )


def classification_report(
    df: DataFrame, label: str, prediction: str, classes: Sequence[int | str] = (0, 1)
) -> DataFrame:
    """Return per-class precision, recall, F1 and support, plus accuracy and averages.

    ``row_label`` is a class, 'accuracy', 'macro avg' or 'weighted avg'. Each of ``classes`` gets a
    row even if it never occurs. Accuracy is reported in ``f1_score``. Division by zero returns 0.
    """
    confusion_matrix = df.groupBy(label, prediction).count().toDF("truth", "guess", "n")
    class_counts = confusion_matrix.selectExpr(
        """stack(2, string(truth), n, 0L, if(truth = guess, n, 0L), string(guess), 0L, n, 0L)
           AS (class, support, guessed, correct)"""
    )
    expected_classes = create_inline_table(
        df.sparkSession, "class string", [(str(name),) for name in classes]
    )
    class_metrics = (
        class_counts.union(expected_classes.selectExpr("class", "0L", "0L", "0L"))
        .groupBy("class")
        .agg(*(F.sum(name).alias(name) for name in ("support", "guessed", "correct")))
        .selectExpr(
            "class",
            "support",
            "coalesce(try_divide(correct, guessed), 0) AS p",
            "coalesce(try_divide(correct, support), 0) AS r",
            "coalesce(try_divide(2 * correct, guessed + support), 0) AS f",
        )
    )
    weighted_avg_template = (
        "coalesce(try_divide(sum({0} * support), sum(support)), 0) AS weighted_{0}"
    )
    averaged = class_metrics.rollup("class").agg(
        F.expr("grouping(class) = 1 AS overall"),
        F.expr("sum(support) AS support"),
        *(F.expr(f"avg({metric}) AS {metric}") for metric in "prf"),
        *(F.expr(weighted_avg_template.format(metric)) for metric in "prf"),
    )
    # Support-weighted recall equals accuracy.
    report = averaged.selectExpr(
        """stack(4,
            NOT overall, class, p, r, f,
            overall, 'accuracy', NULL, NULL, weighted_r,
            overall, 'macro avg', p, r, f,
            overall, 'weighted avg', weighted_p, weighted_r, weighted_f
        ) AS (applies, row_label, precision_score, recall_score, f1_score)""",
        "support",
    )
    return report.where("applies").drop("applies")
