"""Readers and writers for CSV, JSON and Parquet files, using a shared CSV dialect."""

import csv
from collections.abc import Collection, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.errors import OutputExistsError, check
from tallyhouse.functions.text import quote_name, quote_text
from tallyhouse.session import run_concurrently
from tallyhouse.sources import filesystem

_CSV_DIALECT = {"header": "true", "escape": '"', "encoding": "UTF-8"}

# By default Spark also reads a quoted empty field as null. With a sentinel that never occurs in the
# data (two Unicode noncharacters), only unquoted empty fields are null and "" stays an empty string.
_NULL_MARKER = "\uffff\ufffe"

# Common header aliases used by other tools, mapped to our column names.
_USUAL_HEADINGS = {"timestamp": "ts", "date": "view_date"}

_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_WHOLE_FIELDS = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_HEADER_LINES = 1_000

_MICROSECONDS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_KEEP_PADDING = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

WRITE_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_DIALECT, **_KEEP_PADDING, **_MICROSECONDS},
    "json": {"ignoreNullFields": "false", **_MICROSECONDS},
}

READ_OPTIONS = {
    "parquet": {},
    "csv": {
        **_CSV_DIALECT,
        "nullValue": _NULL_MARKER,
        "multiLine": "true",
        "enforceSchema": "false",
    },
    "json": {},
}


@dataclass(frozen=True)
class CsvLayout:
    """Layout options for a set of CSV files that share the same header.

    Attributes:
        multiline: Whether quoted fields contain line breaks. Spark cannot split such files across
            tasks. By default a quick scan detects them, so all other files remain splittable.
        check_header: Match columns by name, ignoring case and order. If False, match them by
            position regardless of the header names.
        headings: Mapping from header alias to column name.
    """

    multiline: bool | None = None
    check_header: bool = True
    headings: Mapping[str, str] = field(default_factory=dict)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    layout: CsvLayout = CsvLayout(),
    *,
    defaults: Mapping[str, Any] | None = None,
    infer_types: bool = False,
) -> DataFrame:
    """Read UTF-8 CSV files with a header. Missing or unparseable fields become null.

    ``path`` is a file, directory or glob pattern. Columns not in ``schema`` are ignored. A schema
    column missing from the header raises an error unless it has an entry in ``defaults``. Without
    a schema, column names come from the header and all columns are strings unless ``infer_types``
    is set, which costs an extra pass over the data.
    """
    lines = spark.read.text(filesystem.require_path(spark, path))
    raw_header, multiline_files = run_concurrently(
        spark,
        [partial(read_header, lines), partial(_find_multiline_files, lines, layout)],
    )
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    names = deduplicate_column_names(
        raw_header or (target_schema.names if target_schema else [])
    )
    # Partition columns derived from directory names come last.
    fields = [
        *(StructField(name, StringType()) for name in names),
        *lines.drop("value").schema,
    ]
    if infer_types:
        multiline = bool(layout.multiline or multiline_files)
        inferred_schema = scan_csv(
            spark, path, inferSchema=True, multiLine=multiline
        ).schema
        fields = [
            StructField(column.name, inferred.dataType)
            for column, inferred in zip(fields, inferred_schema)
        ]
    source_schema = StructType(fields)
    target_schema = target_schema or source_schema
    source_names = _resolve_header_names(
        source_schema.names, target_schema.names, layout, defaults or {}
    )
    types = {
        source_name: target_schema[name].dataType
        for name, source_name in source_names.items()
    }
    read_fields = [
        StructField(name, types.get(name, StringType())) for name in source_schema.names
    ]

    by_position = not layout.check_header or names != raw_header
    scan = partial(
        scan_csv, spark, path, schema=StructType(read_fields), enforceSchema=by_position
    )
    df = scan(multiLine=bool(layout.multiline))
    if multiline_files:
        is_multiline = is_from_files(multiline_files)
        df = df.where(~is_multiline).union(scan(multiLine=True).where(is_multiline))
    columns = (
        (
            quote_name(source_names[column.name])
            if column.name in source_names
            else F.lit(defaults[column.name]).cast(column.dataType)
        )
        for column in target_schema
    )
    return df.select(*columns).toDF(*target_schema.names)


def scan_csv(spark: SparkSession, path: str, **options: Any) -> DataFrame:
    """Read CSV files in the shared dialect, defaulting to positional, single-line parsing."""
    read_options = {
        **READ_OPTIONS["csv"],
        "multiLine": False,
        "enforceSchema": True,
        **options,
    }
    return spark.read.load(path, "csv", **read_options)


def read_header(lines: DataFrame) -> list[str]:
    """Return the raw header names from one of the files in a text scan."""
    first_block_df = lines.where("_metadata.file_block_start = 0 AND trim(value) != ''")
    header_lines = first_block_df.head(1)
    if header_lines and header_lines[0].value.count('"') % 2:
        header_lines = first_block_df.head(_HEADER_LINES)
    return next(csv.reader(line.value + "\n" for line in header_lines), [])


def deduplicate_column_names(header: Iterable[str]) -> list[str]:
    """Append the 1-based position to each empty or duplicate name, ignoring case."""
    unique_names: dict[str, str] = {}
    for position, name in enumerate(header, 1):
        while not name or name.lower() in unique_names:
            name += f"_{position}"
        unique_names[name.lower()] = name
    return list(unique_names.values())


def has_unclosed_quote(line: Column) -> Column:
    """Return a predicate matching CSV lines with an unclosed or malformed quoted field."""
    return line.contains('"') & ~line.rlike(_WHOLE_FIELDS)


def is_from_files(files: Iterable[str]) -> Column:
    """Return a predicate matching rows from ``files``. Filtering on it prunes all other files."""
    return F.expr(f"_metadata.file_path IN ({', '.join(map(quote_text, files))})")


def store(
    rows: DataFrame, path: str, file_format: str = "parquet", *, overwrite: bool = False
) -> DataFrame:
    """Write ``rows`` as 'parquet', 'csv' (with a header) or 'json' lines, and read them back.

    All three formats round-trip values, including padded, empty and null strings. The path must
    not exist unless ``overwrite`` is set; see :func:`filesystem.overwriting`.
    """
    spark = rows.sparkSession
    with _open_output_path(spark, path, overwrite) as output_path:
        rows.write.save(output_path, file_format, **WRITE_OPTIONS[file_format])
    return spark.read.load(path, file_format, rows.schema, **READ_OPTIONS[file_format])


def write_partitioned(
    rows: DataFrame, path: str, column: str, *, overwrite: bool = False
) -> DataFrame:
    """Write ``rows`` as Parquet partitioned by ``column``, and read them back like :func:`store`."""
    with _open_output_path(rows.sparkSession, path, overwrite) as output_path:
        rows.write.parquet(output_path, partitionBy=column)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(*map(quote_name, rows.columns))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each file as one unparsed row, with its path as ``file_id`` and its text as ``body``."""
    files_df = spark.read.text(filesystem.require_path(spark, path), wholetext=True)
    return files_df.selectExpr("_metadata.file_path AS file_id", "value AS body")


def _open_output_path(
    spark: SparkSession, path: str, overwrite: bool
) -> AbstractContextManager[str]:
    if not overwrite and filesystem.exists(spark, path):
        raise OutputExistsError(f"Output already exists: {path}")
    return filesystem.overwriting(spark, path)


def _find_multiline_files(lines: DataFrame, layout: CsvLayout) -> list[str]:
    """Return the paths of files that have a line ending inside a quoted field.

    Collecting the paths is safe because the driver already holds the full file listing.
    """
    if layout.multiline is not None:
        return []
    unclosed_df = lines.where(has_unclosed_quote(F.col("value")))
    return [
        path
        for (path,) in unclosed_df.select("_metadata.file_path").distinct().collect()
    ]


def _resolve_header_names(
    header: Sequence[str],
    names: Sequence[str],
    layout: CsvLayout,
    optional: Collection[str],
) -> dict[str, str]:
    """Map each target column name to its name in the CSV header."""
    required = [name for name in names if name not in optional]
    if layout.check_header:
        header_lookup = {source_name.casefold(): source_name for source_name in header}
        aliases = [
            *_USUAL_HEADINGS.items(),
            *zip(names, names),
            *layout.headings.items(),
        ]
        resolved = {
            name: header_lookup[alias.casefold()]
            for alias, name in aliases
            if name in names and alias.casefold() in header_lookup
        }
    else:
        # A partition column comes last, regardless of its position in the target schema.
        resolved = {name: name for name in optional if name == header[-1]}
        file_columns = names if len(header) >= len(names) and not resolved else required
        resolved |= zip(file_columns, header)
    missing = [name for name in required if name not in resolved]
    check(not missing, f"The CSV header {list(header)} lacks the columns {missing}")
    return resolved
