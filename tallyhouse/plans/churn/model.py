"""Churn classifier: a pipeline of feature preprocessing and a random forest."""

import logging
import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.draws import DEFAULT_SEED, DeterministicRandom
from tallyhouse.operators.features import FeaturePreparation
from tallyhouse.operators.rows import repartition_for_parallelism
from tallyhouse.operators.sampling import stratified_split
from tallyhouse.plans.churn.analysis import (
    CATEGORICAL_INPUTS,
    NUMERIC_INPUTS,
    filter_labelled,
)
from tallyhouse.workspace import cached

logger = logging.getLogger(__name__)

_ROWS_PER_TASK = 500_000
_MIN_TASKS = 8

# Declaring two classes avoids a scan, and keeps both even if the training set contains only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. The depth limit bounds model size regardless of data volume.

    Attributes:
        max_rows: Maximum number of rows used to fit the forest, sampled by a hash of customer id.
    """

    trees: int = 200
    max_depth: int = 5
    min_rows_per_leaf: int = 20
    seed: int = DEFAULT_SEED
    max_rows: int = 20_000


def build_feature_preparation() -> FeaturePreparation:
    """Build the unfitted preprocessing stage that converts customer rows to features."""
    return FeaturePreparation(NUMERIC_INPUTS, CATEGORICAL_INPUTS)


def split(customers: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Assign labelled customers a ``subset``: 80% 'train' and 20% 'test', stratified by churn."""
    return stratified_split(
        filter_labelled(customers), "customer_id", "churn", seed=seed
    )


def train(
    split_df: DataFrame, settings: ForestSettings = ForestSettings()
) -> PipelineModel:
    """Fit the preprocessor and the random forest on only the 'train' rows from :func:`split`.

    The preprocessor is fit on all training rows, and the forest on at most ``settings.max_rows``.
    The forest draws bootstrap samples per partition, so its input is partitioned and sorted by
    customer id to make the model reproducible across clusters and task retries.
    """
    train_df = split_df.where("subset = 'train'").withMetadata(
        "churn", _BINARY_LABEL_METADATA
    )
    preprocessor = build_feature_preparation().fit(train_df)
    row_count = preprocessor.training_rows()
    if row_count == 0:
        logger.warning(
            "There are no customers to train on, so the model gives everyone even odds"
        )
        return _build_constant_model()
    num_partitions = max(_MIN_TASKS, math.ceil(settings.max_rows / _ROWS_PER_TASK))
    forest = RandomForestClassifier(
        labelCol="churn",
        probabilityCol="class_probabilities",
        rawPredictionCol="",
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_rows_per_leaf,
        featureSubsetStrategy="sqrt",
        seed=settings.seed,
    )
    sample_key = DeterministicRandom("customer_id", settings.seed).uniform(
        "forest", 0, row_count
    )
    sampled = (
        train_df.where(sample_key < 2 * settings.max_rows)
        .orderBy(sample_key)
        .limit(settings.max_rows)
    )
    partitioned = sampled.repartition(
        num_partitions, "customer_id"
    ).sortWithinPartitions("customer_id")
    with cached(
        preprocessor.transform(partitioned).select("churn", "features")
    ) as features_df:
        forest_model = forest.fit(features_df)
    _drop_training_summary(forest_model, split_df.sparkSession)
    return PipelineModel([preprocessor, forest_model])


def score(customers: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the ``probability`` of churn and the ``predicted`` label to raw customer rows."""
    probability = vector_to_array(F.col("class_probabilities"))[1].alias("probability")
    scored = model.transform(repartition_for_parallelism(customers, "customer_id"))
    return scored.select(*customers.columns, probability).selectExpr(
        "*", "int(probability > 0.5) AS predicted"
    )


def _build_constant_model() -> PipelineModel:
    constant_stage = SQLTransformer(
        statement="SELECT *, 0.5d AS stays, 0.5d AS leaves FROM __THIS__"
    )
    assembler = VectorAssembler(
        inputCols=["stays", "leaves"], outputCol="class_probabilities"
    )
    return PipelineModel([constant_stage, assembler])


def _drop_training_summary(
    forest_model: RandomForestClassificationModel, spark: SparkSession
) -> None:
    """Drop the training summary so that the session is not serialized with every scoring task.

    In Spark 4.1, a session is no longer serializable once any of its queries has used ``observe``.
    """
    forest_model._java_obj.setSummary(getattr(spark._jvm, "scala.Option").empty())
