"""Product ETL: fetch each product ID, validate the records, and write the valid ones."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import check
from tallyhouse.functions.text import normalize_label
from tallyhouse.operators.fetch import FetchPolicy, LookupFn, fetch_with_checkpoints
from tallyhouse.operators.validation import (
    INTEGER,
    NOT_BLANK,
    NUMBER,
    TEXT,
    Field,
    above,
    filter_valid,
    filter_invalid,
    validate_bodies,
    get_value_columns,
)
from tallyhouse.plans.products.collection import KEY
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import store
from tallyhouse.workspace import materialize, new_scratch_path

logger = logging.getLogger(__name__)

PRODUCT_FIELDS = (
    Field("id", INTEGER),
    Field("name", TEXT),
    Field("category", TEXT, [NOT_BLANK], normalize=normalize_label),
    Field("price", NUMBER, [above(0)]),
)


@dataclass(frozen=True)
class ProductLoadResult:
    """The outputs of a product load, with a single-row ``summary`` of reconciliation counts."""

    products: DataFrame
    rejects: DataFrame
    failures: DataFrame
    summary: DataFrame


def fetch_products(
    requests_df: DataFrame,
    lookup_fn: LookupFn,
    policy: FetchPolicy = FetchPolicy(),
    resume_dir: str | None = None,
) -> DataFrame:
    """Fetch each product once, validate the responses in parallel, and materialize the result.

    If ``resume_dir`` is set, fetched records are checkpointed there and are not fetched again.
    """
    checkpoint_dir = resume_dir or new_scratch_path(requests_df.sparkSession, "fetched")
    responses_df = fetch_with_checkpoints(
        requests_df, KEY, lookup_fn, checkpoint_dir, policy
    )
    validated_df = validate_bodies(responses_df, PRODUCT_FIELDS)
    return materialize(
        validated_df.withColumn("body", F.expr("if(size(errors) > 0, body, NULL)"))
    )


def get_quarantined_records(validated_df: DataFrame) -> DataFrame:
    """Return the invalid records from :func:`fetch_products`, with ``body`` and ``errors``."""
    return filter_invalid(validated_df.where("ok")).select(KEY, "body", "errors")


def run_load(
    requests_df: DataFrame,
    lookup_fn: LookupFn,
    output_dir: str,
    policy: FetchPolicy = FetchPolicy(),
    resume_dir: str | None = None,
) -> ProductLoadResult:
    """Run the product load end to end and reconcile its row counts.

    Overwrites four outputs in ``output_dir``: ``products.parquet`` and ``products.csv`` with the
    valid records, ``rejects.json`` with the invalid ones, and ``failures.json`` with the IDs that
    could not be fetched. Existing outputs are not modified until all fetching is complete.
    """
    validated_df = fetch_products(requests_df, lookup_fn, policy, resume_dir)
    valid_df = filter_valid(validated_df).select(
        KEY, *get_value_columns(PRODUCT_FIELDS)
    )
    outputs = [
        ("products", "parquet", valid_df),
        ("products", "csv", valid_df),
        ("rejects", "json", get_quarantined_records(validated_df)),
        (
            "failures",
            "json",
            validated_df.where("NOT ok").select(KEY, "attempts", "reason"),
        ),
    ]
    products_df, csv_df, rejects_df, failures_df = run_concurrently(
        requests_df.sparkSession,
        (
            partial(
                store,
                df,
                f"{output_dir}/{name}.{file_format}",
                file_format,
                overwrite=True,
            )
            for name, file_format, df in outputs
        ),
    )
    summary_df = validated_df.selectExpr(
        "count(*) AS requested",
        "count_if(NOT ok) AS fetch_failed",
        "count_if(ok) AS fetched",
        "count_if(size(errors) = 0) AS valid_records",
        "count_if(ok AND size(errors) > 0) AS invalid_records",
    ).withColumn("rows_saved", products_df.selectExpr("count(*)").scalar())
    _check_counts(
        summary_df.withColumn("csv_rows", csv_df.selectExpr("count(*)").scalar())
    )
    return ProductLoadResult(products_df, rejects_df, failures_df, summary_df)


def _check_counts(summary_df: DataFrame) -> None:
    counts = summary_df.first()
    logger.info("Product load: %s", counts.asDict())
    counts_match = (
        counts.requested == counts.fetched + counts.fetch_failed
        and counts.fetched == counts.valid_records + counts.invalid_records
        and counts.valid_records == counts.rows_saved == counts.csv_rows
    )
    check(
        counts_match, f"The counts of the product load do not add up: {counts.asDict()}"
    )
