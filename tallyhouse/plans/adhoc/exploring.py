"""Profile and query files that have no table definition."""

import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.profiling import profile_columns
from tallyhouse.session import run_concurrently
from tallyhouse.sources import filesystem
from tallyhouse.sources.files import read_csv
from tallyhouse.sources.mixed_csv import read_mixed_csv

_FORMATS = ("csv", "parquet", "json")
# A Parquet file's magic number, and the first byte of the page header or footer that follows it.
_PARQUET_MAGIC = "PAR1\x15"

_STRING_LITERAL_PATTERN = r"'(?:[^'\\]|\\.)*'"
# Group 1 consumes tokens that could be mistaken for path references: string literals, quoted
# identifiers, comments, and expressions in which FROM is followed by a value.
_SQL_TOKEN_PATTERN = re.compile(
    rf"""( {_STRING_LITERAL_PATTERN} | "(?:[^"\\]|\\.)*" | `[^`]*` | --[^\n]* | /\*.*?\*/ | \bDISTINCT\s+FROM\b
        | \b(?:extract|overlay|substr|substring|trim)\s*\((?:{_STRING_LITERAL_PATTERN}|[^()']|\([^()]*\))*?\bFROM\b )
      | \b(?P<format>{"|".join(_FORMATS)})\.`(?P<named>[^`]+)`
      | (?P<clause>\b(?:FROM|JOIN)\s*)'(?P<quoted>[^']+)'""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL,
)


def profile_files(spark: SparkSession, path: str) -> DataFrame:
    """Profile the columns of CSV (with headers), Parquet or JSON Lines files, in column order.

    Column names and types are inferred from the files alone; see :func:`profile_columns`.
    """
    file_format = _detect_format(spark, path)
    df = (
        read_mixed_csv(spark, path)
        if file_format == "csv"
        else read_any(spark, path, file_format)
    )
    return profile_columns(df).orderBy("column_no")


def query_files(spark: SparkSession, query: str) -> DataFrame:
    """Run a Spark SQL query that references files, directories or glob patterns as tables.

    Quote a path after FROM or JOIN, as in ``FROM 'exports/*.csv'``, or use it anywhere with a
    format prefix, as in csv.`exports`. See :func:`read_any` for how paths are read. Files are
    queried in place, so predicate pushdown and column pruning apply.
    """
    sources: dict[tuple[str, str | None], str] = {}
    template, position = "", 0
    for match in _SQL_TOKEN_PATTERN.finditer(query):
        if path := match["named"] or match["quoted"]:
            placeholder = sources.setdefault(
                (path, match["format"]), f"files{len(sources)}"
            )
            prefix = query[position : match.start()] + (match["clause"] or "")
            template = f"{template}{_escape_braces(prefix)} {{{placeholder}}} "
            position = match.end()
    if not sources:
        return spark.sql(query)
    tables = run_concurrently(
        spark, [partial(read_any, spark, *source) for source in sources]
    )
    template += _escape_braces(query[position:])
    return spark.sql(template, **dict(zip(sources.values(), tables)))


def read_any(
    spark: SparkSession, path: str, file_format: str | None = None
) -> DataFrame:
    """Read Parquet, JSON Lines, or CSV with a header, inferring CSV types from all rows.

    If ``file_format`` is omitted, it is detected from the extension, falling back to the content.
    """
    file_format = (file_format or _detect_format(spark, path)).lower()
    if file_format == "csv":
        return read_csv(spark, path, infer_types=True)
    return spark.read.load(filesystem.require_path(spark, path), file_format)


def _detect_format(spark: SparkSession, path: str) -> str:
    if (extension := path.rstrip("/").rpartition(".")[2].lower()) in _FORMATS:
        return extension
    lines = spark.read.text(filesystem.require_path(spark, path))
    first_row = lines.select(F.col("value").startswith(_PARQUET_MAGIC)).first()
    return "parquet" if first_row and first_row[0] else "csv"


def _escape_braces(text: str) -> str:
    return text.replace("{", "{{").replace("}", "}}")
