"""Run Tallyhouse jobs and queries from the command line or from a scheduler."""

import argparse
import logging
import sys
from argparse import Namespace as Arguments
from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import TallyhouseError
from tallyhouse.functions.draws import DEFAULT_SEED
from tallyhouse.operators.fetch import FetchPolicy
from tallyhouse.plans.academic.loading import load_all
from tallyhouse.plans.academic.schema import load_raw_tables
from tallyhouse.plans.adhoc.exploring import profile_files, query_files, read_any
from tallyhouse.plans.churn.analysis import read_customers
from tallyhouse.plans.churn.model import score
from tallyhouse.plans.churn.study import run_study
from tallyhouse.plans.events.analysis import read_events, summarize
from tallyhouse.plans.feeds.definitions import MONTHLY_SALES, USERS
from tallyhouse.plans.feeds.intake import run_ingestion
from tallyhouse.plans.products.collection import Collection
from tallyhouse.plans.products.etl import run_load
from tallyhouse.plans.sales.cleaning import read_orders, run_cleaning
from tallyhouse.plans.sales.report import TOP_CATEGORIES, ReportSettings, run_report
from tallyhouse.plans.samples.campus import write_campus
from tallyhouse.plans.samples.synthetic import write_samples
from tallyhouse.plans.viewing.analysis import TOP_TITLES
from tallyhouse.plans.viewing.parsing import read_exports
from tallyhouse.plans.viewing.personal import review_export
from tallyhouse.plans.viewing.report import publish_review
from tallyhouse.plans.weblogs.analysis import read_access_logs, traffic_report
from tallyhouse.plans.weblogs.importing import LogColumns, import_logs
from tallyhouse.registry import get_query_registry
from tallyhouse.session import build_session
from tallyhouse.sources.catalog import Namespace
from tallyhouse.sources.files import CsvLayout, read_csv, read_documents, store
from tallyhouse.sources.lookups import make_http_lookup
from tallyhouse.sources.reports import ReportStore
from tallyhouse.sources.tables import register_views
from tallyhouse.streaming import aggregations
from tallyhouse.streaming.intake import StreamingIngestion

Command = Callable[[SparkSession, Arguments], DataFrame | None]

_FEEDS = {feed.name: feed for feed in (USERS, MONTHLY_SALES)}
_STREAMS = {
    "log-counts": aggregations.LOG_COUNTS,
    "log-error-rate": aggregations.LOG_ERROR_RATE,
    "event-summary": aggregations.EVENT_SUMMARY,
    "binges": aggregations.VIEWING_BINGE,
    "users": StreamingIngestion(USERS),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, show the start of its result, and give the exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        result = arguments.run(
            SparkSession.getActiveSession() or build_session(), arguments
        )
    except TallyhouseError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if result is not None:
        if arguments.save:
            result = store(result, arguments.save, arguments.save_format)
        result.show(arguments.show, truncate=60)
    return 0


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query on a data folder."""
    return get_query_registry()[args.name](spark, args.data_dir)


def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a Spark SQL statement on the tables of a data folder, or on files named by path."""
    if args.data_dir:
        register_views(spark, args.data_dir)
    for name, path in args.table:
        read_any(spark, path).createOrReplaceTempView(name)
    return query_files(spark, args.statement)


def _profile(spark: SparkSession, args: Arguments) -> DataFrame:
    """Give the types, missing values and distributions of an unknown CSV, Parquet or JSON table."""
    return profile_files(spark, args.input)


def _generate(spark: SparkSession, args: Arguments) -> None:
    """Write sample logs, events, sales, subscribers, users and a campus to a new data folder."""
    write_samples(spark, args.data_dir, args.rows, args.seed)
    write_campus(spark, args.data_dir, args.rows)


def _traffic_report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report on CSV access logs."""
    return traffic_report(read_access_logs(spark, args.input, _build_csv_layout(args)))


def _import_logs(spark: SparkSession, args: Arguments) -> DataFrame:
    """Gather CSV access logs with differing headers into one Parquet table."""
    headings = {**LogColumns().headings, **dict(args.heading)}
    return import_logs(
        spark, args.input, args.output, LogColumns(args.columns, headings=headings)
    )


def _event_summary(spark: SparkSession, args: Arguments) -> DataFrame:
    """Summarize the amounts in CSV event files."""
    return summarize(read_events(spark, args.input, _build_csv_layout(args)))


def _clean_sales(spark: SparkSession, args: Arguments) -> DataFrame:
    """Clean CSV order exports into a Parquet table."""
    raw = read_orders(spark, args.input, _build_csv_layout(args))
    return run_cleaning(raw, args.output, exact=not args.approximate).rows


def _sales_report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Add a report on CSV order exports to a history of reports."""
    settings = ReportSettings(
        args.input, args.output, args.top, _build_csv_layout(args)
    )
    return run_report(spark, settings, args.stamp)


def _viewing_review(spark: SparkSession, args: Arguments) -> DataFrame:
    """Review every account in CSV viewing exports."""
    history = read_exports(spark, args.input, _build_csv_layout(args))
    return publish_review(
        history, ReportStore(spark, args.output), args.stamp, args.top
    )["summary"]


def _review_export(spark: SparkSession, args: Arguments) -> DataFrame:
    """Give the whole review of one person's CSV export of titles and dates."""
    return review_export(
        spark,
        args.input,
        args.output,
        top=args.top,
        stamp=args.stamp,
        layout=_build_csv_layout(args),
    )


def _churn_study(spark: SparkSession, args: Arguments) -> DataFrame:
    """Study CSV customer files and save the trained model."""
    customers = read_customers(spark, args.input, _build_csv_layout(args))
    return run_study(customers, ReportStore(spark, args.output), args.stamp).tables[
        "summary"
    ]


def _churn_score(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score CSV customer files with a saved model."""
    return score(
        read_customers(spark, args.input, _build_csv_layout(args)),
        PipelineModel.load(args.model),
    )


def _validate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate the JSON files of a feed, and list the errors."""
    documents = read_documents(spark, args.input)
    stored = run_ingestion(documents, _FEEDS[args.feed], args.output, args.valid_format)
    return stored.rejects.selectExpr("file_id", "record_index", "inline(errors)")


def _collect_products(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fetch the ids in CSV files. Run again on the same output, it retries those that failed."""
    collection = Collection(
        spark, args.output, make_http_lookup(args.url), FetchPolicy(args.in_flight)
    )
    return (
        collection.retry()
        if collection.runs()
        else collection.start(_read_product_ids(spark, args))
    )


def _load_products(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fetch, validate and save the products whose ids are in CSV files."""
    lookup = make_http_lookup(args.url)
    policy = FetchPolicy(args.in_flight)
    return run_load(
        _read_product_ids(spark, args), lookup, args.output, policy, args.resume_dir
    ).summary


def _load_academic(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the academic tables of a data folder into a namespace, enforcing their constraints."""
    raw = load_raw_tables(spark, args.data_dir)
    return load_all(raw, Namespace.create(spark, args.namespace, args.output))


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Keep a stored result current while files arrive in a data folder."""
    _STREAMS[args.name].start(
        spark, args.data_dir, args.output, args.interval
    ).awaitTermination()


def _build_csv_layout(args: Arguments) -> CsvLayout:
    return CsvLayout(args.multiline, not args.by_position, dict(args.heading))


def _assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _read_product_ids(spark: SparkSession, args: Arguments) -> DataFrame:
    return (
        read_csv(spark, args.input, "product_id bigint", _build_csv_layout(args))
        .dropna()
        .distinct()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(run: Command, *positionals: str) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for positional in positionals:
            command.add_argument(positional)
        command.add_argument(
            "--show", type=int, default=50, help="result rows to print"
        )
        command.add_argument(
            "--save", metavar="PATH", help="also write the result to a new path"
        )
        command.add_argument(
            "--save-format", choices=("parquet", "csv", "json"), default="parquet"
        )
        return command

    def add_pairs(
        command: argparse.ArgumentParser, flag: str, form: str, purpose: str
    ) -> None:
        command.add_argument(
            flag,
            action="append",
            default=[],
            type=_assignment,
            metavar=form,
            help=purpose,
        )

    def add_csv_job(run: Command, *positionals: str) -> argparse.ArgumentParser:
        command = add(run, "input", *positionals)
        command.add_argument(
            "--multiline",
            action=argparse.BooleanOptionalAction,
            help="whether fields span lines; by default a quick pass finds out",
        )
        add_pairs(
            command, "--heading", "HEADING=COLUMN", "another name that the header uses"
        )
        command.add_argument(
            "--by-position", action="store_true", help="ignore the header's names"
        )
        return command

    query = add(_query, "data_dir")
    query.add_argument(
        "name", choices=get_query_registry(), metavar="name", help="one of: %(choices)s"
    )
    sql = add(_sql)
    sql.add_argument("data_dir", nargs="?")
    sql.add_argument("statement")
    add_pairs(
        sql, "--table", "NAME=PATH", "CSV, Parquet or JSON files to query under a name"
    )
    add(_profile, "input")

    generate = add(_generate, "data_dir")
    generate.add_argument("--rows", type=int, default=100_000, help="records per table")
    generate.add_argument("--seed", type=int, default=DEFAULT_SEED)

    gather = add(_import_logs, "input", "output")
    gather.add_argument(
        "--columns", nargs="+", default=LogColumns.wanted, help="columns to keep"
    )
    add_pairs(gather, "--heading", "HEADING=COLUMN", "another name that a header uses")

    add_csv_job(_traffic_report)
    add_csv_job(_event_summary)
    clean = add_csv_job(_clean_sales, "output")
    clean.add_argument(
        "--approximate", action="store_true", help="estimate the quantiles"
    )

    report = add_csv_job(_sales_report, "output")
    report.add_argument(
        "--top", type=int, default=TOP_CATEGORIES, help="categories to list"
    )
    reviews = [add_csv_job(run, "output") for run in (_viewing_review, _review_export)]
    for review in reviews:
        review.add_argument(
            "--top", type=int, default=TOP_TITLES, help="titles to list per viewer"
        )
    study = add_csv_job(_churn_study, "output")
    for stamped in (report, *reviews, study):
        stamped.add_argument(
            "--stamp", help="such as 20260301_090000; by default the present time"
        )
    add_csv_job(_churn_score, "model")

    validate = add(_validate, "input", "output")
    validate.add_argument("--feed", choices=_FEEDS, default=USERS.name)
    validate.add_argument(
        "--valid-format", choices=("parquet", "csv"), default="parquet"
    )

    collect, load = (
        add_csv_job(run, "output") for run in (_collect_products, _load_products)
    )
    load.add_argument(
        "--resume-dir", help="keep what is fetched here, and go on from it"
    )
    for fetch in (collect, load):
        fetch.add_argument(
            "--url", required=True, help="with {product_id} as a placeholder"
        )
        fetch.add_argument("--in-flight", type=int, default=FetchPolicy.max_in_flight)

    add(_load_academic, "data_dir", "output").add_argument(
        "--namespace", default="academic"
    )

    stream = add(_stream, "data_dir", "output")
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "--interval", help="such as '1 minute'; by default catch up and stop"
    )
    return parser
