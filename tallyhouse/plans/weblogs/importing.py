"""Ingest access logs from servers whose CSV files have different schemas."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import store
from tallyhouse.sources.mixed_csv import read_mixed_csv


@dataclass(frozen=True)
class LogColumns:
    """Column selection and header mapping for a log import.

    Attributes:
        wanted: The columns of the output table.
        required: The columns that every file must have, or the import fails.
        headings: A mapping from header aliases to canonical column names.
    """

    wanted: Sequence[str] = (
        "ip",
        "ts",
        "method",
        "path",
        "status",
        "bytes",
        "user_agent",
    )
    required: Sequence[str] = ("ip", "ts", "path", "status")
    headings: Mapping[str, str] = field(default_factory=lambda: {"timestamp": "ts"})


def import_logs(
    spark: SparkSession,
    path: str,
    output_path: str,
    column_spec: LogColumns = LogColumns(),
) -> DataFrame:
    """Write all rows of the CSV files to one new Parquet table and return the saved table.

    Columns are matched by exact name, and values are kept as raw strings. Empty fields become empty
    strings, and columns missing from a file are null. Nothing is written if a header is invalid.
    """
    logs = read_mixed_csv(
        spark,
        path,
        column_spec.wanted,
        required=column_spec.required,
        headings=column_spec.headings,
    )
    return store(logs, output_path)
