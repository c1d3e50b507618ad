"""Read the corpus tables in a data directory and train models on them.

``documents`` has ``doc_id``, ``text`` and ``lang``. ``labels`` has ``quality`` and ``toxic`` for a
subset of the documents. ``benchmark`` has ``item_id`` and ``text``, ``pages`` has ``page_id`` and
``url``, and ``embeddings`` has ``vec_id``, ``embedding`` and ``label``. Each table is a Parquet
file or directory.

A fixed fraction of the documents is held out from training so that the models can be evaluated.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.boosted_trees import BoostedTrees
from tallyhouse.llm.language import LanguageModel, fit_language_model
from tallyhouse.llm.quality import fit_quality_model
from tallyhouse.llm.toxicity import ToxicityModel, fit_toxicity_model
from tallyhouse.sources import filesystem


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(
        filesystem.require_path(spark, f"{data_dir}/{name}.parquet")
    )


def is_label_holdout() -> Column:
    """Return whether a document is in the one-fifth holdout set for quality and toxicity labels."""
    return _assign_fold(5) == 0


def is_language_holdout() -> Column:
    """Return whether a document is in the one-third holdout set for language identification."""
    return _assign_fold(3) == 1


def train_quality_model(spark: SparkSession, data_dir: str) -> BoostedTrees:
    """Train the quality model on the labels outside the holdout set."""
    return fit_quality_model(
        read_table(spark, data_dir, "documents"), _read_training_labels(spark, data_dir)
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels outside the holdout set."""
    return fit_toxicity_model(
        read_table(spark, data_dir, "documents"), _read_training_labels(spark, data_dir)
    )


def train_language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Train the language identification model on the documents outside the holdout set."""
    return fit_language_model(
        read_table(spark, data_dir, "documents").where(~is_language_holdout())
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").where(~is_label_holdout())


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
