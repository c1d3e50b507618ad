"""Ingest a feed's documents into valid records, rejected records and a file audit table.

Documents are rows with ``file_id`` and ``body`` columns, read from a table or with
:func:`tallyhouse.sources.files.read_documents`.
"""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import check
from tallyhouse.functions import json_values
from tallyhouse.operators.json_records import explode_records
from tallyhouse.operators.rows import repartition_for_parallelism
from tallyhouse.operators.validation import (
    filter_valid,
    filter_invalid,
    validate,
    get_value_columns,
)
from tallyhouse.plans.feeds.definitions import Feed
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import store
from tallyhouse.workspace import cached

logger = logging.getLogger(__name__)

_RECORD_COUNTS = (
    "coalesce(sum(records), 0) AS records",
    "count_if(valid) AS valid_records",
    "count_if(NOT valid) AS invalid_records",
)


@dataclass(frozen=True)
class IngestionResult:
    """The three output tables produced by ingesting a feed.

    Attributes:
        valid: ``file_id``, ``record_index`` and the typed fields.
        rejects: ``file_id``, ``record_index``, the raw JSON as ``input``, and all ``errors``.
        files: ``file_id``, ``readable``, the number of ``records``, and the ``body`` if unreadable.
    """

    valid: DataFrame
    rejects: DataFrame
    files: DataFrame


def filter_feed_documents(json_files: DataFrame, feed: Feed) -> DataFrame:
    """Filter a table or stream containing multiple feeds to one feed's documents."""
    return json_files.where(F.col("feed") == feed.name).select("file_id", "body")


def list_records(documents: DataFrame, feed: Feed) -> DataFrame:
    """Return all records with ``file_id``, ``record_index``, ``input`` and the raw ``record``."""
    exploded = explode_records(
        repartition_for_parallelism(documents, "file_id"), feed.records_path
    )
    return exploded.where("record_index IS NOT NULL").drop("body", "records")


def count_json_types_by_key(documents: DataFrame, feed: Feed) -> DataFrame:
    """Count ``records`` by top-level key and JSON value type."""
    values_by_key = F.col("record.parsed").try_cast("map<string, variant>")
    types_by_key = F.coalesce(
        F.transform_values(
            values_by_key, lambda _, value: json_values.json_type(value)
        ),
        F.transform_values("record.members", lambda _, member: member["kind"]),
    )
    field_types = list_records(documents, feed).select(
        F.explode(types_by_key).alias("field", "json_type")
    )
    return field_types.groupBy("field", "json_type").agg(F.expr("count(*) AS records"))


def validate_documents(documents: DataFrame, feed: Feed) -> DataFrame:
    """Parse and validate in one pass, producing the input to :func:`split_validation_results`."""
    paths = [field.path for field in feed.fields]
    records = explode_records(
        repartition_for_parallelism(documents, "file_id"), feed.records_path, paths
    )
    # Repartition after parsing to avoid skew, since one document may contain most of the records.
    validated = validate(
        repartition_for_parallelism(
            records, "file_id", "record_index", origin=documents
        ),
        feed.fields,
    )
    return validated.drop("record").withColumn(
        "input", F.expr("if(size(errors) > 0, input, NULL)")
    )


def split_validation_results(validated: DataFrame, feed: Feed) -> IngestionResult:
    """Split the output of :func:`validate_documents` into the valid, rejects and files tables."""
    records = validated.where("record_index IS NOT NULL")
    key_columns = ["file_id", "record_index"]
    return IngestionResult(
        valid=filter_valid(records).select(
            *key_columns, *get_value_columns(feed.fields)
        ),
        rejects=filter_invalid(records).select(*key_columns, "input", "errors"),
        files=validated.where("record_index IS NULL").selectExpr(
            "file_id",
            "records IS NOT NULL AS readable",
            "coalesce(records, 0) AS records",
            "body",
        ),
    )


def run_ingestion(
    documents: DataFrame, feed: Feed, output_dir: str, valid_format: str = "parquet"
) -> IngestionResult:
    """Validate documents, write the results to a new directory, and return the stored tables.

    Valid records go to ``valid.parquet`` or ``valid.csv``, rejects to ``rejects.json`` and the
    file audit table to ``files.parquet``. An unreadable file does not fail the run.
    """
    with cached(validate_documents(documents, feed)) as validated:
        tables = split_validation_results(validated, feed)
        # The first write populates the cache, which the two concurrent writes then reuse.
        files = store(tables.files, f"{output_dir}/files.parquet")
        valid, rejects = run_concurrently(
            documents.sparkSession,
            [
                partial(
                    store,
                    tables.valid,
                    f"{output_dir}/valid.{valid_format}",
                    valid_format,
                ),
                partial(store, tables.rejects, f"{output_dir}/rejects.json", "json"),
            ],
        )
    result = IngestionResult(valid, rejects, files)
    _check_counts(result)
    return result


def count_records_per_file(result: IngestionResult) -> DataFrame:
    """Return each file's ``readable`` flag and its total, valid and invalid record counts."""
    return (
        _union_audit_rows(result)
        .groupBy("file_id")
        .agg(F.expr("bool_and(readable) AS readable"), *map(F.expr, _RECORD_COUNTS))
    )


def _check_counts(result: IngestionResult) -> None:
    counts = (
        _union_audit_rows(result)
        .selectExpr(*_RECORD_COUNTS, "count_if(NOT readable)")
        .first()
    )
    logger.info("%d records: %d valid, %d invalid; %d unreadable files", *counts)
    total, valid, invalid, _ = counts
    check(
        valid + invalid == total,
        f"{valid} valid and {invalid} invalid records are not {total}",
    )


def _union_audit_rows(result: IngestionResult) -> DataFrame:
    return (
        result.files.selectExpr(
            "file_id", "readable", "records", "boolean(NULL) AS valid"
        )
        .union(result.valid.selectExpr("file_id", "NULL", "NULL", "true"))
        .union(result.rejects.selectExpr("file_id", "NULL", "NULL", "false"))
    )
