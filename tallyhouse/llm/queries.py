"""Corpus operators with their production settings, each run on a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import tables
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.embeddings import cluster_embeddings
from tallyhouse.llm.language import identify_languages
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality import score_quality
from tallyhouse.llm.simhash import cluster_by_simhash
from tallyhouse.llm.token_store import write_token_store
from tallyhouse.llm.tokenization import Vocabulary
from tallyhouse.llm.toxicity import score_toxicity
from tallyhouse.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from tallyhouse.operators.rows import repartition_for_parallelism
from tallyhouse.sources.inline import create_inline_table
from tallyhouse.workspace import new_scratch_path

URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
MIN_COSINE = 0.93


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality and flag those in the holdout set."""
    scored = score_quality(
        _read_document_texts(spark, data_dir),
        tables.train_quality_model(spark, data_dir),
    )
    return scored.select(
        "doc_id", tables.is_label_holdout().alias("held_out"), "score", "predicted"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the holdout set."""
    scored = score_toxicity(
        _read_document_texts(spark, data_dir),
        tables.train_toxicity_model(spark, data_dir),
    )
    return scored.select(
        "doc_id", tables.is_label_holdout().alias("held_out"), "score", "predicted"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document and flag those in the holdout set."""
    predictions = identify_languages(
        _read_document_texts(spark, data_dir),
        tables.train_language_model(spark, data_dir),
    )
    held_out = tables.is_language_holdout().alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token shards, read each back by key, and return its checksum."""
    documents = tables.read_table(spark, data_dir, "documents")
    vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=2)
    store = write_token_store(documents, new_scratch_path(spark, "tokens"), vocabulary)
    stored = store.fetch(documents.select("doc_id"))
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and near-duplicate cluster, linking at Hamming distance <= 3."""
    return cluster_by_simhash(_read_document_texts(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the item and its position."""
    benchmark_items = tables.read_table(spark, data_dir, "benchmark")
    return find_contamination(_read_document_texts(spark, data_dir), benchmark_items)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to every page's URL. Pages that match no rule are allowed."""
    pages = tables.read_table(spark, data_dir, "pages").select("page_id", "url")
    verdicts = apply_url_rules(
        pages, create_inline_table(spark, RULE_SCHEMA, URL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the embeddings within each label, linking at cosine similarity >= ``MIN_COSINE``."""
    embeddings = tables.read_table(spark, data_dir, "embeddings")
    return cluster_embeddings(embeddings, MIN_COSINE, label_column="label")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each segment's position and checksum."""
    segments = pack_documents(
        _read_document_texts(spark, data_dir), load_packing_vocabulary()
    )
    return segments.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def load_packing_vocabulary() -> Vocabulary:
    """Load the tokenizer used to pack training sequences."""
    return Vocabulary.load("word_bpe_49k.json", end_id=0)


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = tables.read_table(spark, data_dir, "documents")
    return repartition_for_parallelism(
        documents.select("doc_id", "text"), "doc_id", origin=documents
    )
