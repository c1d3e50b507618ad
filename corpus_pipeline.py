"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. Classifiers are
trained on the tables in that directory, so a document's classification does not depend on the
other input rows. Every stage except the last preserves its input schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import tables
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.language import filter_by_language
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality import filter_by_quality
from tallyhouse.llm.queries import load_packing_vocabulary
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.workspace import RollingScratchTable


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no confident language match."""
    return filter_by_language(docs, tables.train_language_model(spark, sf_dir))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.3. Keep all if there are no training labels."""
    return filter_by_quality(docs, tables.train_quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, choosing the smallest id."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, tables.read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids, checksum and packed sequence position of each document chunk."""
    return pack_documents(docs, load_packing_vocabulary()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", filter_languages),
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output to shared storage as Parquet.

    Each intermediate output is deleted once the next stage completes.
    """
    docs = tables.read_table(spark, sf_dir, "documents")
    scratch_table = RollingScratchTable()
    for _, stage in STAGES:
        docs = scratch_table.materialize(stage(spark, docs, sf_dir))
    return docs
