"""Size-limited samples of labelled texts for training the classifiers."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.draws import DeterministicRandom
from tallyhouse.operators.joins import join_group_aggregates

# Sort columns that give sampled rows a deterministic order, independent of partitioning.
SAMPLE_ORDER_COLUMNS = ("turn", "label")


def sample_labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_rows: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return a class-balanced sample of at most ``max_rows`` labelled texts, selected by id hash.

    Every class gets an equal quota, and any quota a rare class cannot fill goes to the others. The
    result has ``turn`` (the sort key), ``label``, the ``class_size`` before sampling, and ``text``.
    Rows with a null id, label or text are excluded. A duplicate id counts once per distinct label,
    using its minimum text.
    """
    valid_labels = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label")
    ).dropna()
    class_sizes = valid_labels.groupBy("label").agg(F.count("*").alias("class_size"))
    sampled_labels = (
        join_group_aggregates(valid_labels, class_sizes, ["label"])
        .withColumn(
            "turn", DeterministicRandom("id").uniform("training") * F.col("class_size")
        )
        .where(F.col("turn") < max_rows)
        .distinct()
        .orderBy(*SAMPLE_ORDER_COLUMNS)
        .limit(max_rows)
    )
    texts = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    )
    labelled_texts = texts.dropna().join(F.broadcast(sampled_labels), "id")
    return labelled_texts.groupBy(*SAMPLE_ORDER_COLUMNS, "class_size").agg(
        F.min("text").alias("text")
    )


@dataclass(frozen=True)
class Examples:
    """Model inputs, labels and class sizes for a training sample, in sampling order."""

    inputs: pa.ChunkedArray
    labels: np.ndarray
    class_sizes: np.ndarray

    @classmethod
    def collect(cls, sample: DataFrame, inputs: Column) -> "Examples":
        """Compute ``inputs`` on the executors and collect them without collecting the raw texts."""
        table = sample.select(
            *SAMPLE_ORDER_COLUMNS, "class_size", inputs.alias("inputs")
        ).toArrow()
        table = table.sort_by([(name, "ascending") for name in SAMPLE_ORDER_COLUMNS])
        return cls(
            table["inputs"], table["label"].to_numpy(), table["class_size"].to_numpy()
        )

    def prior_shift(self) -> float:
        """Return the offset to the fitted log odds of label 1 that corrects for class balancing."""
        sizes_by_class = [self.class_sizes[self.labels == label] for label in (0, 1)]
        if not all(map(len, sizes_by_class)):
            return 0.0
        negative_rate, positive_rate = (
            len(sizes) / sizes[0] for sizes in sizes_by_class
        )
        return float(np.log(negative_rate / positive_rate))


def filter_binary_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Keep rows whose label is 0/1 or false/true, and cast the label to int."""
    int_labels = labels.withColumn(label_column, F.col(label_column).try_cast("int"))
    return int_labels.where(F.col(label_column).isin(0, 1))


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log odds of label 1, with a pseudocount of 0.5 per class to keep them finite."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def with_prediction(documents: DataFrame, score: Column, threshold: float) -> DataFrame:
    """Add or replace ``score`` and ``predicted``, which is 1 if ``score >= threshold``, else 0."""
    scored_df = documents.withColumn("score", score)
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
