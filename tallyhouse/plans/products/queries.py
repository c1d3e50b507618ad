"""Queries over the ``product_source`` table, which holds recorded product service responses."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.fetch import FetchPolicy
from tallyhouse.plans.products import etl
from tallyhouse.plans.products.collection import Collection
from tallyhouse.sources.lookups import make_replay_lookup
from tallyhouse.sources.tables import load_table
from tallyhouse.workspace import new_scratch_path


def product_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every product with timeouts and retries, and return the result for each ID."""
    return _create_collector(spark).start(_load_requests(spark, data_dir))


def product_dead_letter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every product and return the failed IDs from the dead-letter output."""
    collector = _create_collector(spark)
    collector.start(_load_requests(spark, data_dir))
    return collector.dead_letter()


def product_dead_letter_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every product, retry the failed IDs, and return each ID's state after both runs."""
    collector = _create_collector(spark)
    requests_df = _load_requests(spark, data_dir)
    collector.start(requests_df)
    collector.retry(requests_df)
    return collector.state()


def product_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch, validate and write the products, and return the saved records."""
    return _run_product_load(spark, data_dir).products


def product_etl_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a load's row counts: requested, failed, fetched, valid, invalid and saved."""
    return _run_product_load(spark, data_dir).summary


def product_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per field that failed validation, with the raw response body."""
    validated_df = etl.fetch_products(
        _load_requests(spark, data_dir),
        make_replay_lookup(),
        _build_fetch_policy(spark),
    )
    return etl.get_quarantined_records(validated_df).selectExpr(
        "product_id", "inline(errors)", "body"
    )


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    source_df = load_table(spark, data_dir, "product_source")
    return source_df.selectExpr("product_id", "to_json(replies) AS replies", "body")


def _build_fetch_policy(spark: SparkSession) -> FetchPolicy:
    """Use no backoff and one in-flight request per core, since replayed responses are instant."""
    return FetchPolicy(
        max_in_flight=spark.sparkContext.defaultParallelism, retry_waits=(0, 0)
    )


def _create_collector(spark: SparkSession) -> Collection:
    return Collection(
        spark,
        new_scratch_path(spark, "collection"),
        make_replay_lookup(),
        _build_fetch_policy(spark),
    )


def _run_product_load(spark: SparkSession, data_dir: str) -> etl.ProductLoadResult:
    output_dir = new_scratch_path(spark, "products")
    return etl.run_load(
        _load_requests(spark, data_dir),
        make_replay_lookup(),
        output_dir,
        _build_fetch_policy(spark),
    )
