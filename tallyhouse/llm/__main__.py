"""Run a corpus operator over a data folder and store its whole result as Parquet."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyhouse.errors import TallyhouseError
from tallyhouse.llm import queries
from tallyhouse.registry import get_module_queries
from tallyhouse.session import build_session
from tallyhouse.sources.files import store


def main(argv: Sequence[str] | None = None) -> int:
    """Run a query, save its result, print the first rows, and return the exit code."""
    queries_by_name = get_module_queries(queries)
    parser = argparse.ArgumentParser(
        prog="python -m tallyhouse.llm", description=__doc__
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a new path")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        result_df = store(
            queries_by_name[args.query](spark, args.data_dir), args.output
        )
    except TallyhouseError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    result_df.show(truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
