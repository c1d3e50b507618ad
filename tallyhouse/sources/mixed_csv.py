"""Read CSV files with different headers into one DataFrame of string columns.

An initial pass groups the files by header line and multiline mode. Each group is then scanned
separately, and Spark splits its files across tasks unless their quoted fields contain line breaks.
"""

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import check
from tallyhouse.session import run_concurrently
from tallyhouse.sources import files, filesystem


@dataclass(frozen=True)
class _FileGroup:
    """Files that share the same header and multiline mode."""

    header: Sequence[str]
    multiline: bool
    paths: Sequence[str]


def read_mixed_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    *,
    required: Collection[str] = (),
    headings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read UTF-8 CSV files, resolving columns against each file's own header.

    Names must match exactly, and ``headings`` maps header aliases to column names. If ``columns``
    is omitted, all columns are read in order of first appearance. Empty fields become empty
    strings. A column missing from a file is null for its rows, or an error if it is ``required``.
    """
    groups = _group_files_by_layout(
        spark.read.text(filesystem.require_path(spark, path))
    )
    check(bool(groups), f"There is no CSV header in {path}")
    headers = [
        group.header if columns else files.deduplicate_column_names(group.header)
        for group in groups
    ]
    columns = columns or list(
        dict.fromkeys(name for header in headers for name in header)
    )

    def read_group(group: _FileGroup, header: Sequence[str]) -> DataFrame:
        aliases = [*(headings or {}).items(), *zip(columns, columns)]
        indices = {
            name: header.index(alias) for alias, name in aliases if alias in header
        }
        missing = [name for name in required if name not in indices]
        check(
            not missing, f"The header of {group.paths[0]} lacks the columns {missing}"
        )
        schema = ", ".join(f"_c{index} string" for index in range(len(header)))
        df = files.scan_csv(spark, path, schema=schema, multiLine=group.multiline)
        exprs = (
            f"ifnull(_c{indices[c]}, '')" if c in indices else "string(NULL)"
            for c in columns
        )
        return (
            df.where(files.is_from_files(group.paths)).selectExpr(*exprs).toDF(*columns)
        )

    return reduce(DataFrame.union, map(read_group, groups, headers))


def _group_files_by_layout(lines: DataFrame) -> list[_FileGroup]:
    """Group the files in a text scan by header line and multiline mode.

    Collecting one row per file is safe because the driver already holds the full file listing.
    """
    file_layouts_df = (
        lines.where("trim(value) != ''")
        .select("value", "_metadata.file_path", "_metadata.file_block_start")
        .withColumn("line", F.monotonically_increasing_id())
        .groupBy("file_path")
        .agg(
            F.expr("min_by(xxhash64(value), line) FILTER (WHERE file_block_start = 0)"),
            F.bool_or(files.has_unclosed_quote(F.col("value"))),
        )
    )
    paths_by_layout = defaultdict(list)
    for path, header_hash, multiline in sorted(file_layouts_df.collect()):
        paths_by_layout[header_hash, multiline].append(path)

    def build_group(multiline: bool, paths: list[str]) -> _FileGroup:
        header = files.read_header(lines.where(files.is_from_files(paths[:1])))
        return _FileGroup(header, multiline, paths)

    tasks = [
        partial(build_group, multiline, paths)
        for (_, multiline), paths in paths_by_layout.items()
    ]
    return run_concurrently(lines.sparkSession, tasks)
